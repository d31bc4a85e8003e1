"""The wide table of ratings with their catalogue entries, and per-movie rollups.

Most descriptive questions about the wide table only need, per movie, a few
counts of its rating rows plus the movie's catalogue entry. Aggregating the
ratings by movie first and joining the catalogue afterwards keeps the hot
movie (one title can hold a tenth of all rows) inside map-side partial
aggregation, so no task ever sees all of its rows, and the join touches one
row per movie instead of one per rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
WIDE_COLUMNS = RATING_COLUMNS + ["title", "genres"]


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings left-joined to the catalogue on ``movie_id``; six columns.

    A rating whose movie is missing (or whose ``movie_id`` is null) keeps
    null ``title`` and ``genres``. The row count equals that of ``ratings``
    since catalogue ids are unique. Spark picks the join algorithm from the
    catalogue's measured size: a broadcast while it is small, otherwise a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    cat = movies.select("movie_id", "title", "genres")
    return ratings.select(*RATING_COLUMNS).join(cat, "movie_id", "left").select(*WIDE_COLUMNS)


def movie_rollup(ratings: DataFrame, **aggregates: Column) -> DataFrame:
    """One row per ``movie_id`` of ``ratings`` (null forming one group).

    Always has ``n``, the number of rating rows; extra named aggregates are
    added as given.
    """
    aggs = [F.count(F.lit(1)).alias("n")] + [c.alias(name) for name, c in aggregates.items()]
    return ratings.groupBy("movie_id").agg(*aggs)


def with_catalogue(rollup: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach ``title`` and ``genres`` to a per-movie rollup (left join)."""
    return rollup.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")


def rated_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, title, genres)`` of the wide table.

    Only rated movies appear; a rated movie missing from the catalogue has
    null title and genres, and null ``movie_id`` ratings give one all-null row.
    """
    rated = ratings.select("movie_id").distinct()
    return with_catalogue(rated, movies).select("movie_id", "title", "genres")


def count_with_null(col: str) -> Column:
    """Distinct values of a column, a null counting as one more value."""
    has_null = F.coalesce(F.max(F.col(col).isNull().cast("long")), F.lit(0))
    return F.count_distinct(F.col(col)) + has_null


def stack_rows(row: DataFrame, key_name: str, value_name: str,
               items: list[tuple[object, Column]]) -> DataFrame:
    """Turn named columns of a (one-row) frame into key-value rows."""
    pairs = [F.struct(F.lit(k).alias(key_name), v.alias(value_name)) for k, v in items]
    return row.select(F.explode(F.array(*pairs)).alias("_kv")).select("_kv.*")
