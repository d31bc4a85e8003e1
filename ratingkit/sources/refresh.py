"""Ratings kept up to date with a folder of text files, parsing only files that are new or changed.

Every refresh writes the lines that it parsed, valid and bad ones apart, to a new folder, and then a
manifest that says for each file present which folder holds its lines. The newest complete manifest is
what counts. A refresh that breaks off therefore changes nothing, and rows of changed or removed files
drop out because no manifest names them any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..scratch import saved
from ..session import path_exists, subfolders
from .files import listed_files, numbered_lines
from .text import classify_rating_lines

MANIFEST = "file_name string, size bigint, modified timestamp, ingest int, folder string"
LINES = ("file_name string, line_no bigint, line string, user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
         "reason string, folder string, valid boolean")


def _manifests(spark: SparkSession, store: str) -> tuple[int, int]:
    """Numbers of the newest complete manifest (0 before the first) and of the next one."""
    numbers = [int(name) for name in subfolders(spark, f"{store}/manifests")]
    return (max((n for n in numbers if path_exists(spark, f"{store}/manifests/{n}/_SUCCESS")), default=0), max(numbers, default=0) + 1)


def _manifest(spark: SparkSession, store: str, number: int) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{store}/manifests/{number}") if number else spark.createDataFrame([], MANIFEST)


def _current_lines(spark: SparkSession, store: str) -> DataFrame:
    """Parsed lines of the files that the manifest names, and the ingest that parsed each."""
    files = _manifest(spark, store, _manifests(spark, store)[0])
    folders = [r["folder"] for r in files.select("folder").distinct().collect()]  # at most one for each refresh
    if not folders:
        return spark.createDataFrame([], f"{LINES}, ingest int")
    lines = spark.read.schema(LINES).option("basePath", f"{store}/lines").parquet(*(f"{store}/lines/folder={name}" for name in folders))
    return lines.join(files.select("file_name", "folder", "ingest"), ["file_name", "folder"])


def current_ratings(spark: SparkSession, store: str) -> DataFrame:
    """``(source_file, line_no, user_id, movie_id, rating, rated_at, ingest)`` of the valid lines of the files
    present at the last refresh; ``ingest`` is the refresh that parsed the file."""
    return _current_lines(spark, store).filter("valid").select(
        F.col("file_name").alias("source_file"), "line_no", "user_id", "movie_id", "rating", "rated_at", "ingest")


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """``(file_name, line_no, line, reason)`` of the lines of these files that are not valid ratings."""
    return _current_lines(spark, store).filter("not valid").select("file_name", "line_no", "line", "reason")


def refresh_ratings(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Bring the ratings in the folder ``store`` up to date with the rating files of ``folder``.

    A file whose name, size and time are those of an earlier refresh isn't read again. The rows are those
    that a rebuild would give. Without any change, nothing is written. Returns ``current_ratings``.
    """
    last, number = _manifests(spark, store)
    known, here = _manifest(spark, store, last), uuid.uuid4().hex
    files = saved(listed_files(spark, folder).join(known, ["file_name", "size", "modified"], "left").select(
        "file_name", "size", "modified", F.coalesce("ingest", F.lit(number)).alias("ingest"), F.coalesce("folder", F.lit(here)).alias("folder")))
    changed = [r["file_name"] for r in files.filter(F.col("folder") == here).select("file_name").collect()]
    if changed:
        lines = classify_rating_lines(numbered_lines(spark, folder, changed))
        (lines.withColumn("line", F.when(~F.col("valid"), F.col("line")))  # valid lines are known by their fields
         .write.partitionBy("valid").parquet(f"{store}/lines/folder={here}"))
    if changed or not last or files.count() < known.count():
        files.coalesce(1).write.parquet(f"{store}/manifests/{number}")
    return current_ratings(spark, store)
