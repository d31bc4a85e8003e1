"""Reading the rating feed as a stream and keeping its results.

Delivery is at least once: a repeated delivery is an identical copy of the
first, ``received_at`` included. Copies may arrive however late, and files
in any order, so events are kept in a table by the day of ``received_at``.
A micro-batch drops copies among its own rows and those whose event a
stored day already has; only the days that it touches are read.

What a job derives from the new events of a micro-batch, such as counts and
sums per movie, goes to a table of its own, from which the total is added up.
Both tables have a partition per micro-batch. A replay ignores and
overwrites its own, so results are exact across stops and restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_day
from ..session import is_file, path_exists
from ..sources.tables import FEED_SCHEMA

EVENTS_SCHEMA = T.StructType([*FEED_SCHEMA, T.StructField("day", T.DateType()), T.StructField("batch_id", T.IntegerType())])


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or one file as a glob."""
    if is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return f"{parent}/{{{name}}}"
    return path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating feed at ``path`` (a Parquet file or folder) as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def new_events(batch: DataFrame, batch_id: int, events: str) -> DataFrame:
    """Store the events of a micro-batch that no other batch has, and return them."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["event_id"]).withColumn("day", utc_day(F.col("received_at")))
    if path_exists(spark, events):
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        stored = (spark.read.schema(EVENTS_SCHEMA).parquet(events)
                  .filter(F.col("day").isin(days) & (F.col("batch_id") != batch_id)).select("event_id"))
        fresh = fresh.join(stored, "event_id", "left_anti")
    own = f"{events}/batch_id={batch_id}"
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(own))
    return spark.read.schema(EVENTS_SCHEMA).parquet(own).select(*FEED_SCHEMA.names)


def process_feed(stream: DataFrame, folder: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Process everything available now, and return what ``derive`` made of the new events of every
    batch so far."""
    spark = stream.sparkSession
    table = f"{folder}/table"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        derived = derive(new_events(batch, batch_id, f"{folder}/events"))
        derived.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = derive(spark.createDataFrame([], FEED_SCHEMA)).schema
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)
