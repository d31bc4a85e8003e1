"""Jobs over the tags of rated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tags
from ..sources.tables import RatingTables
from .profiling import RATED_CATALOG_SQL, WIDE_SQL

# Movie tags in DuckDB: pieces of the tag set split on '|', trimmed, without
# empty pieces and the no-tags marker, each once per movie.
MOVIE_TAGS_SQL = """
SELECT movie_id, unnest(list_distinct(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)),
                                                  lambda x: x <> '' AND x <> '(no genres listed)'))) AS tag
FROM movies
"""


def movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue entry expanded into one row per tag."""
    return tags.movie_tags(RatingTables(spark, data_dir).movies())


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tags used by rated movies."""
    t = RatingTables(spark, data_dir)
    return tags.tag_vocabulary(t.ratings(), t.movies())


TAG_VOCABULARY_SQL = f"""
SELECT DISTINCT mt.tag FROM ({MOVIE_TAGS_SQL}) mt WHERE mt.movie_id IN (SELECT movie_id FROM ratings)
"""


def tag_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated movie with a 0/1 column per vocabulary tag (g01, g02, ...)."""
    t = RatingTables(spark, data_dir)
    return tags.tag_indicators(t.ratings(), t.movies())[0]


def tag_set_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies per whole tag-set string."""
    t = RatingTables(spark, data_dir)
    return tags.tag_set_item_counts(t.ratings(), t.movies())


TAG_SET_ITEM_COUNTS_SQL = f"SELECT genres, count(*) AS n_movies FROM ({RATED_CATALOG_SQL}) GROUP BY genres"


def top_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty tag sets carried by the most rated movies, ties kept."""
    t = RatingTables(spark, data_dir)
    return tags.top_tag_sets(t.ratings(), t.movies(), k=30)


TOP_TAG_SETS_SQL = f"""
SELECT genres, n_movies, rk::INT AS rank FROM (
  SELECT *, rank() OVER (ORDER BY n_movies DESC) AS rk FROM ({TAG_SET_ITEM_COUNTS_SQL})) WHERE rk <= 30
"""


def exact_tag_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings whose whole tag set is one of four single tags."""
    from ..operators.profile import QUIZ_TAGS, exact_tag_set_counts as op
    t = RatingTables(spark, data_dir)
    return op(t.ratings(), t.movies(), QUIZ_TAGS)


EXACT_TAG_SET_COUNTS_SQL = f"""
SELECT genres, count(*) AS n FROM ({WIDE_SQL})
WHERE genres IN ('Drama', 'Comedy', 'Thriller', 'Romance') GROUP BY genres
"""


def user_tag_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stored ratings per whole tag-set string."""
    t = RatingTables(spark, data_dir)
    return tags.user_tag_set_counts(t.ratings(), t.movies())


USER_TAG_SET_COUNTS_SQL = f"SELECT user_id, genres, count(*) AS n FROM ({WIDE_SQL}) GROUP BY user_id, genres"


def user_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stored ratings of movies carrying each tag."""
    t = RatingTables(spark, data_dir)
    return tags.user_tag_counts(t.ratings(), t.movies())


USER_TAG_COUNTS_SQL = f"""
SELECT r.user_id, mt.tag, count(*) AS n FROM ratings r JOIN ({MOVIE_TAGS_SQL}) mt ON r.movie_id = mt.movie_id
GROUP BY r.user_id, mt.tag
"""


def unpivot_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with a count for every vocabulary tag, zeros included."""
    t = RatingTables(spark, data_dir)
    return tags.unpivot_tag_counts(t.ratings(), t.movies())


UNPIVOT_TAG_COUNTS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM ratings), v AS ({TAG_VOCABULARY_SQL}), c AS ({USER_TAG_COUNTS_SQL})
SELECT u.user_id, v.tag, coalesce(c.n, 0)::BIGINT AS n
FROM u CROSS JOIN v LEFT JOIN c ON c.user_id IS NOT DISTINCT FROM u.user_id AND c.tag = v.tag
"""


def tag_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings and their mean per single tag."""
    t = RatingTables(spark, data_dir)
    return tags.tag_rating_counts(t.ratings(), t.movies())


TAG_RATING_COUNTS_SQL = f"""
SELECT mt.tag, count(*) AS n, avg(r.rating) AS mean_rating
FROM ratings r JOIN ({MOVIE_TAGS_SQL}) mt ON r.movie_id = mt.movie_id GROUP BY mt.tag
"""

MOVIE_TAGS_QUERY_SQL = MOVIE_TAGS_SQL
