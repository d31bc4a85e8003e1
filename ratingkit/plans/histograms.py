"""Log-scale histograms behind the activity plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile, tags
from ..operators.histogram import log_histogram
from ..sources.tables import RatingTables
from .profiling import RATED_CATALOG_SQL, WIDE_SQL
from .tagging import USER_TAG_COUNTS_SQL

BINS = 30


def _histogram_sql(counts_sql: str, base: int) -> str:
    """Reference SQL of a log-scale histogram over a query with column ``v``."""
    log = "log10" if base == 10 else "log2"
    return f"""
WITH c AS ({counts_sql}),
x AS (SELECT {log}(v::DOUBLE) AS x FROM c),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {BINS - 1} AS w FROM x),
binned AS (SELECT CASE WHEN b.w = 0 THEN 0 ELSE ceil(round((x.x - b.lo) / b.w - 0.5, 9)) END::INT AS bin
           FROM x CROSS JOIN b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (SELECT unnest(range(0, (SELECT max(bin) FROM binned) + 1))::INT AS bin)
SELECT bins.bin, pow({base}, b.lo + (bins.bin - 0.5) * b.w) AS lower,
       pow({base}, b.lo + (bins.bin + 0.5) * b.w) AS upper, coalesce(counts.n, 0)::BIGINT AS n
FROM bins CROSS JOIN b LEFT JOIN counts ON counts.bin = bins.bin
"""


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-10 log histogram of ratings per movie."""
    counts = profile.item_activity(RatingTables(spark, data_dir).ratings()).filter(
        F.col("movie_id").isNotNull())
    return log_histogram(counts, "n", 10, BINS)


ITEM_ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT count(*) AS v FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id", 10)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-10 log histogram of ratings per user."""
    return log_histogram(profile.user_activity(RatingTables(spark, data_dir).ratings()), "n", 10, BINS)


USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("SELECT count(*) AS v FROM ratings GROUP BY user_id", 10)


def tag_set_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-10 log histogram of rated movies per tag set."""
    t = RatingTables(spark, data_dir)
    return log_histogram(tags.tag_set_item_counts(t.ratings(), t.movies()), "n_movies", 10, BINS)


TAG_SET_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT count(*) AS v FROM ({RATED_CATALOG_SQL}) GROUP BY genres", 10)


def user_tag_set_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-2 log histogram of per-user rating counts per tag set."""
    t = RatingTables(spark, data_dir)
    return log_histogram(tags.user_tag_set_counts(t.ratings(), t.movies()), "n", 2, BINS)


USER_TAG_SET_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT count(*) AS v FROM ({WIDE_SQL}) GROUP BY user_id, genres", 2)


def user_tag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-2 log histogram of per-user rating counts per single tag."""
    t = RatingTables(spark, data_dir)
    return log_histogram(tags.user_tag_counts(t.ratings(), t.movies()), "n", 2, BINS)


USER_TAG_HISTOGRAM_SQL = _histogram_sql(f"SELECT n AS v FROM ({USER_TAG_COUNTS_SQL})", 2)
