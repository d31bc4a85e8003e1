"""Merging newly arrived ratings into the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.wide import RATING_COLUMNS
from .keys import distinct_events

KEY = ["user_id", "movie_id"]


def pool_with_reasons(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored ratings and distinct feed events with ``reason``, null for a valid rating."""
    rating = F.col("rating")
    reason = (F.when(F.col("movie_id").isNull(), "no movie").when(rating.isNull(), "no rating")
              .when(~rating.between(0.5, 5) | (rating * 2 != F.floor(rating * 2)), "rating off the scale"))
    pool = ratings.select(*RATING_COLUMNS).unionByName(distinct_events(feed).select(*RATING_COLUMNS))
    return pool.withColumn("reason", reason)


def latest_ratings(valid: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie; of equally late ones the highest. A null time is the
    earliest of all."""
    latest = F.max(F.struct(F.col("rated_at").isNotNull().alias("timed"), "rated_at", "rating")).alias("latest")
    return valid.groupBy(*KEY).agg(latest).select(*KEY, "latest.rating", "latest.rated_at")


def rerating_noise(valid: DataFrame) -> DataFrame:
    """``(n_groups, n_ratings, noise)``: how far users differ from themselves when they rate a movie again.

    Equal rows count once, and so do not change the result; rows without a time are left out. ``noise`` is
    the pooled standard deviation within the groups of a user's ratings of a movie, null without any.
    """
    times = valid.filter("rated_at is not null").select(*RATING_COLUMNS).distinct()
    groups = times.groupBy(*KEY).agg(F.count("*").alias("k"), F.var_pop("rating").alias("spread")).filter("k > 1")
    return groups.agg(F.count("*").alias("n_groups"), F.coalesce(F.sum("k"), F.lit(0)).alias("n_ratings"),
                      F.sqrt(F.sum(F.col("spread") * F.col("k")) / F.sum(F.col("k") - 1)).alias("noise"))
