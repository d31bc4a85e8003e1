import tempfile

import pytest

from ratingkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="ratingkit-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": folder, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
