"""Stored ratings with the feed merged in: the next training table, and how consistent users are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import merge
from ..operators.merge import latest_ratings, pool_with_reasons
from ..session import job_dir
from ..sources.tables import RatingTables


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest valid rating of each movie, stored or newly arrived.

    The merged table and the rejected rows, with the reason, are written to
    the work folder; running the job again replaces both.
    """
    t = RatingTables(spark, data_dir)
    out = job_dir(spark, "merged_ratings", t.path("ratings"))
    pool = pool_with_reasons(t.ratings(), t.feed())
    pool.filter("reason is not null").write.mode("overwrite").parquet(f"{out}/rejected")
    latest_ratings(pool.filter("reason is null")).write.mode("overwrite").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


MERGE_FEED_SQL = """
WITH pool AS (SELECT user_id, movie_id, rating, rated_at FROM ratings
              UNION ALL SELECT user_id, movie_id, rating, rated_at FROM (SELECT DISTINCT * FROM rating_feed)),
v AS (SELECT * FROM pool WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))
SELECT user_id, movie_id, rating, rated_at FROM v
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""


def rerating_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error that no method can avoid, by how far users differ from themselves when they rate again."""
    t = RatingTables(spark, data_dir)
    return merge.rerating_noise(pool_with_reasons(t.ratings(), t.feed()).filter("reason is null"))


RERATING_NOISE_SQL = """
WITH pool AS (SELECT user_id, movie_id, rating, rated_at FROM ratings UNION SELECT user_id, movie_id, rating, rated_at FROM rating_feed),
v AS (SELECT * FROM pool WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)),
g AS (SELECT *, avg(rating) OVER w AS mean, count(*) OVER w AS k FROM v WINDOW w AS (PARTITION BY user_id, movie_id))
SELECT count(DISTINCT (user_id, movie_id)) AS n_groups, count(*) AS n_ratings,
       sqrt(sum((rating - mean) ^ 2) / (count(*) - count(DISTINCT (user_id, movie_id)))) AS noise
FROM g WHERE k > 1
"""
