"""Spark session settings and the shared work folder."""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution with runtime
# broadcast decisions and skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ratingkit",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Where that is unset, a local
    session uses one fixed folder per user on this machine, so that a later
    session finds earlier state again; on a cluster an unset value is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = os.path.join(tempfile.gettempdir(), f"ratingkit-{getpass.getuser()}")
        os.makedirs(folder, exist_ok=True)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder.rstrip("/")


# Version of the layout of checkpoints and tables that jobs keep. Raise it
# when a stateful job changes in a way its old checkpoints cannot follow.
STATE_VERSION = "v3"


def job_dir(spark: SparkSession, kind: str, source: str) -> str:
    """A folder under the work folder, named by job kind and by the source read.

    The same job over the same source finds its earlier state again, so a
    stopped stream resumes and a finished ingest can be reused. The source is
    named by its full path on its file system, whatever the working directory.
    """
    tag = hashlib.sha1(full_path(spark, source).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/ratingkit/{STATE_VERSION}/{kind}/{tag}"


def full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system and every folder spelled out."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
