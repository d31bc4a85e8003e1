"""Which arriving ratings can be scored: key membership against stored ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..scratch import saved

FEED_COLUMNS = ["event_id", "received_at", "user_id", "movie_id", "rating", "rated_at"]


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per ``event_id``; repeated deliveries are identical copies."""
    return feed.dropDuplicates(["event_id"])


def training_rows(ratings: DataFrame) -> DataFrame:
    """Stored ratings usable for fitting: non-null ``movie_id`` and ``rating``."""
    return ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())


def flag_known_keys(events: DataFrame, train: DataFrame) -> DataFrame:
    """``events`` with ``unknown_user`` and ``unknown_movie`` flags.

    The key sets are the distinct users and movies of ``train``, written as
    tables; Spark broadcasts them while they are small and otherwise shuffles,
    splitting the partition of a much-rated movie.
    """
    users = saved(train.select("user_id").distinct()).withColumn("_ku", F.lit(True))
    movies = saved(train.select("movie_id").distinct()).withColumn("_km", F.lit(True))
    return (events.join(users, "user_id", "left").join(movies, "movie_id", "left")
            .withColumn("unknown_user", F.col("_ku").isNull())
            .withColumn("unknown_movie", F.col("_km").isNull())
            .drop("_ku", "_km"))


def keep_known_keys(feed: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct events whose user and movie both have stored ratings."""
    train = training_rows(ratings)
    events = distinct_events(feed)
    return (events.join(saved(train.select("user_id").distinct()), "user_id", "left_semi")
            .join(saved(train.select("movie_id").distinct()), "movie_id", "left_semi")
            .select(*FEED_COLUMNS))


def cold_start_rows(feed: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct events whose user or movie has no stored rating, with flags."""
    flagged = flag_known_keys(distinct_events(feed), training_rows(ratings))
    return (flagged.filter(F.col("unknown_user") | F.col("unknown_movie"))
            .select("event_id", "user_id", "movie_id", "unknown_user", "unknown_movie"))
