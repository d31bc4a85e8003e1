"""Approximate profiling for tables too large to count or sort exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile, sketches
from ..operators.wide import enrich_ratings
from ..sources.tables import RatingTables


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, movies, titles and tag sets of the wide table."""
    t = RatingTables(spark, data_dir)
    wide = enrich_ratings(t.ratings(), t.movies())
    est = sketches.approx_distinct(wide, ["user_id", "movie_id", "title", "genres"])
    return est.select(F.col("user_id").alias("n_users"), F.col("movie_id").alias("n_movies"),
                      F.col("title").alias("n_titles"), F.col("genres").alias("n_tag_sets"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated rating quartiles, with exact least and greatest ratings."""
    r = RatingTables(spark, data_dir).ratings()
    r = r.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return sketches.approx_quantiles(r, "rating", [0.0, 0.25, 0.5, 0.75, 1.0])


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentiles of ratings per user."""
    counts = profile.user_activity(RatingTables(spark, data_dir).ratings())
    return sketches.approx_quantiles(counts, "n", [0.5, 0.9, 0.99], exact_ends=False)


def approx_most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten most-rated movies from bounded per-task summaries."""
    r = RatingTables(spark, data_dir).ratings()
    return sketches.frequent_items(r.filter(F.col("movie_id").isNotNull()), "movie_id", 10)
