"""Typed Parquet tables with explicit schemas.

Every reader names its schema so that Spark never infers types, and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings with ``rating_key``, a hash of each row's values, for seeded draws.

    It doesn't depend on how the table is stored or read. Identical rows
    share a key, and the draws divide such a group exactly.
    """
    df = spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "ratings"))
    key = F.xxhash64("user_id", "movie_id", "rating", "rated_at")
    return df.select("user_id", "movie_id", "rating", "rated_at", key.alias("rating_key"))


class RatingTables:
    """The tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def movies(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "movies")

    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ratings")

    def ratings_keyed(self) -> DataFrame:
        return read_ratings_keyed(self.spark, self.data_dir)

    def feed(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "rating_feed")

    def rating_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "rating_lines")

    def movie_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "movie_lines")

    def score_log(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "score_log")

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
