"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import atexit
import gc
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from .session import work_dir

_folders: dict[str, str] = {}
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _folder(spark: SparkSession) -> str:
    """This run's own folder for intermediate tables, removed when the process ends."""
    app = spark.sparkContext.applicationId
    if app not in _folders:
        _folders[app] = f"{work_dir(spark)}/ratingkit/scratch/{uuid.uuid4().hex}"
        atexit.register(_remove, spark, _folders[app])
    return _folders[app]


def _remove(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext._jsc is not None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(frame: DataFrame) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back.

    Later steps then neither repeat the work behind it nor lose it with an executor.
    """
    spark = frame.sparkSession
    path = f"{_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    back = spark.read.schema(frame.schema).parquet(path)
    _paths[back] = path
    return back


def saved_by(frame: DataFrame, key: str, tasks: int) -> DataFrame:
    """Like ``saved``, with the rows dealt by a key over ``tasks`` files. Later steps group and join by the key without a shuffle."""
    spark, name = frame.sparkSession, f"ratingkit_{uuid.uuid4().hex}"
    path = f"{_folder(spark)}/{name}"
    frame.repartition(tasks, key).write.bucketBy(tasks, key).saveAsTable(name, format="parquet", path=path)
    back = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and the frame knows them
    _paths[back] = path
    return back


def discard(*frames: DataFrame) -> None:
    """Delete tables that ``saved`` returned and that no later step reads."""
    for frame in frames:
        _remove(frame.sparkSession, _paths.pop(frame))


def collect_garbage(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks of finished steps.

    It does so once the Java driver has found that nothing refers to them, which may otherwise be much later.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
