"""Streaming jobs: ingest, running aggregates, scoring and live item effects.

Each job takes the feed path and a folder for its checkpoint and tables,
runs until it has caught up with the feed and returns the batch view of its
result. Running it again resumes from the checkpoint: nothing is counted or
written twice, and a job stopped part-way finishes where it left off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..models import bias
from ..operators.keys import FEED_COLUMNS
from ..session import path_exists
from .feed import feed_stream, process_feed


def _counts(events: DataFrame, *keys) -> DataFrame:
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"), F.count("rating").alias("n_rated"),
                                     F.sum("rating").alias("s"))


def _total(parts: DataFrame, key: str) -> DataFrame:
    """Counts and the mean rating of each key over all batches."""
    added = parts.groupBy(key).agg(F.sum("n_events").alias("n_events"), F.sum("n_rated").alias("n_rated"), F.sum("s").alias("s"))
    return added.select(key, "n_events", "n_rated", F.when(F.col("n_rated") > 0, F.col("s") / F.col("n_rated")).alias("mean_rating"))


def ingest_feed(spark: SparkSession, feed_path: str, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct feed event once to a stored ratings table."""
    return process_feed(feed_stream(spark, feed_path, max_files_per_trigger), folder, lambda events: events.select(*FEED_COLUMNS))


def item_activity(spark: SparkSession, feed_path: str, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of events, of rated events and mean rating per movie."""
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    return _total(process_feed(stream, folder, lambda events: _counts(events, "movie_id")), "movie_id")


def user_activity(spark: SparkSession, feed_path: str, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of events, of rated events and mean rating per user."""
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    return _total(process_feed(stream, folder, lambda events: _counts(events, "user_id")), "user_id")


def rating_distribution(spark: SparkSession, feed_path: str, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct events per rating value."""
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    parts = process_feed(stream, folder, lambda events: events.filter("rating is not null").groupBy("rating").agg(F.count(F.lit(1)).alias("n")))
    return parts.groupBy("rating").agg(F.sum("n").alias("n"))


def daily_counts(spark: SparkSession, feed_path: str, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count and mean rating of events per UTC day on which they were
    given, however long before their arrival."""
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    day = utc_day(F.col("rated_at")).alias("day")
    parts = process_feed(stream, folder, lambda events: _counts(events.filter("rated_at is not null"), day))
    return _total(parts, "day").select("day", "n_events", "mean_rating")


def fit_scoring_model(train: DataFrame, folder: str, force: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fit item and user effects once and keep them as tables for scoring."""
    spark = train.sparkSession
    items_path, users_path = f"{folder}/model/items", f"{folder}/model/users"
    if force or not path_exists(spark, f"{users_path}/_SUCCESS"):
        effects = bias.fit_bias(train)
        effects.items.select("movie_id", "b_i", effects.mu.alias("mu")).write.mode("overwrite").parquet(items_path)
        effects.users.select("user_id", "b_u", "n_u").write.mode("overwrite").parquet(users_path)
    return spark.read.parquet(items_path), spark.read.parquet(users_path)


def score_feed(spark: SparkSession, train: DataFrame, feed_path: str, folder: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each distinct event with the item and user effect model.

    The model is fitted once on stored ratings and joined to the new events
    of each batch; ``error`` is ``rating - prediction``.
    """
    items, users = fit_scoring_model(train, folder)

    def score(events: DataFrame) -> DataFrame:
        return (events.join(items, "movie_id", "left").join(users, "user_id", "left")
                .withColumn("prediction", F.col("mu") + F.col("b_i") + F.col("b_u"))
                .select("event_id", "prediction", (F.col("rating") - F.col("prediction")).alias("error")))

    return process_feed(feed_stream(spark, feed_path, max_files_per_trigger), folder, score)


def learn_users(spark: SparkSession, train: DataFrame, feed_path: str, folder: str, shrink: float = 2.0,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """``(event_id, n_past, prediction)``: each distinct event scored with a user effect that includes the
    user's earlier events.

    The mean and movie effects are fitted once on stored ratings; unknown movies have an effect of 0. An
    event's past is the user's stored ratings and the rated events that came before it, by time of
    arrival and then id, and the user effect is their summed residual over their number plus ``shrink``.
    Each batch stores what its events leave after the movie effect. Reading the result adds these up in
    order, so events that are delivered late still count for those that follow them. Whole days are added
    up first, so that a very active user's events are spread over tasks.
    """
    items, users = fit_scoring_model(train, folder)
    mean = items.select("mu").first()
    mu = F.lit(mean["mu"] if mean else None).cast("double")

    def residuals(events: DataFrame) -> DataFrame:
        known = mu + F.coalesce("b_i", F.lit(0.0))
        return events.join(items.select("movie_id", "b_i"), "movie_id", "left").select(
            "event_id", "user_id", "received_at", known.alias("known"), (F.col("rating") - known).alias("left"))

    events = process_feed(feed_stream(spark, feed_path, max_files_per_trigger), folder, residuals).withColumn("day", utc_day(F.col("received_at")))

    def before(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    by_day = Window.partitionBy("user_id").orderBy("day")
    days = (events.groupBy("user_id", "day").agg(F.count("left").alias("n"), F.sum("left").alias("s"))
            .select("user_id", "day", before("n", by_day).alias("n_days"), before("s", by_day).alias("s_days")))
    within = Window.partitionBy("user_id", "day").orderBy("received_at", "event_id")
    rated = events.withColumn("n", F.col("left").isNotNull().cast("long"))
    own = rated.select("event_id", "user_id", "day", "known", before("n", within).alias("n_day"), before("left", within).alias("s_day"))
    n = F.col("n_day") + F.col("n_days") + F.coalesce("n_u", F.lit(0))
    total = F.col("s_day") + F.col("s_days") + F.coalesce(F.col("n_u") * F.col("b_u"), F.lit(0.0))
    return (own.join(days, ["user_id", "day"]).join(users, "user_id", "left")
            .select("event_id", n.alias("n_past"), (F.col("known") + total / (n + shrink)).alias("prediction")))


def item_effects(spark: SparkSession, train: DataFrame, feed_path: str, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Movie effects over stored ratings plus the deduplicated feed so far.

    The stream keeps each batch's count and rating sum per movie; reading the
    result adds those of the stored ratings and refits ``mu`` and
    ``b_i = mean(rating) - mu`` over the pool.
    """
    def sums(rows: DataFrame) -> DataFrame:
        return (rows.filter("rating is not null").groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))

    live = process_feed(feed_stream(spark, feed_path, max_files_per_trigger), folder, sums)
    pool = (sums(train).unionByName(live).groupBy("movie_id")
            .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    mu = pool.agg(F.sum("s") / F.sum("n")).scalar()
    return pool.select("movie_id", "n", (F.col("s") / F.col("n") - mu).alias("b_i"), mu.alias("mu"))
