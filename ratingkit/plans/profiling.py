"""Descriptive jobs over stored ratings and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile
from ..operators.wide import enrich_ratings as _enrich, rated_catalog as _rated
from ..sources.tables import RatingTables

# The wide table in DuckDB: ratings left-joined to the catalogue.
WIDE_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored rating with its movie's title and tag set."""
    t = RatingTables(spark, data_dir)
    return _enrich(t.ratings(), t.movies())


ENRICH_RATINGS_SQL = WIDE_SQL


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the wide ratings table."""
    t = RatingTables(spark, data_dir)
    return profile.table_shape(t.ratings(), t.movies())


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 6::BIGINT AS n_columns FROM ratings"


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, movies, titles and tag sets among stored ratings."""
    t = RatingTables(spark, data_dir)
    return profile.distinct_counts(t.ratings(), t.movies())


DISTINCT_COUNTS_SQL = f"""
WITH wide AS ({WIDE_SQL})
SELECT (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_users,
       (count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_movies,
       (count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_titles,
       (count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_tag_sets
FROM wide
"""


def rated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries of the movies that have stored ratings."""
    t = RatingTables(spark, data_dir)
    return _rated(t.ratings(), t.movies())


RATED_CATALOG_SQL = f"SELECT DISTINCT movie_id, title, genres FROM ({WIDE_SQL})"


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings per movie."""
    return profile.item_activity(RatingTables(spark, data_dir).ratings())


ITEM_ACTIVITY_SQL = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id"


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings per user."""
    return profile.user_activity(RatingTables(spark, data_dir).ratings())


USER_ACTIVITY_SQL = "SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id"


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings per star value."""
    return profile.rating_distribution(RatingTables(spark, data_dir).ratings())


RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"


def rating_fraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings by fractional part: whole against half stars."""
    return profile.rating_fraction_counts(RatingTables(spark, data_dir).ratings())


RATING_FRACTION_COUNTS_SQL = """
SELECT ((rating % 1) + 1) % 1 AS fraction, count(*) AS n FROM ratings GROUP BY 1
"""


def count_rating_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings equal to 0 and to 3 stars, zero when none."""
    return profile.count_rating_value(RatingTables(spark, data_dir).ratings(), profile.QUIZ_VALUES)


COUNT_RATING_VALUE_SQL = """
SELECT v.value, count(r.rating) AS n
FROM (VALUES (0.0::DOUBLE), (3.0::DOUBLE)) v(value) LEFT JOIN ratings r ON r.rating = v.value
GROUP BY v.value
"""


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide row lacking a value, once per missing column."""
    t = RatingTables(spark, data_dir)
    return profile.null_audit(t.ratings(), t.movies())


NULL_AUDIT_SQL = f"WITH wide AS ({WIDE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", user_id, movie_id, rating, rated_at, title, genres FROM wide WHERE {c} IS NULL"
    for c in ["user_id", "movie_id", "rating", "rated_at", "title", "genres"])


def count_tag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings whose tag set matches each of four tag patterns."""
    t = RatingTables(spark, data_dir)
    return profile.count_tag_matches(t.ratings(), t.movies(), profile.QUIZ_TAGS)


COUNT_TAG_MATCHES_SQL = f"""
WITH wide AS ({WIDE_SQL}),
p(pattern) AS (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance'))
SELECT p.pattern, (SELECT count(*) FROM wide WHERE regexp_matches(wide.genres, p.pattern)) AS n FROM p
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids that share their title with another id."""
    t = RatingTables(spark, data_dir)
    return profile.duplicate_titles(t.ratings(), t.movies())


DUPLICATE_TITLES_SQL = f"""
WITH pairs AS (SELECT DISTINCT movie_id, title FROM ({WIDE_SQL}))
SELECT movie_id, title FROM (SELECT *, count(*) OVER (PARTITION BY title) AS k FROM pairs) WHERE k > 1
"""


def duplicate_title_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts and catalogue entries of movies that share a title."""
    t = RatingTables(spark, data_dir)
    return profile.duplicate_title_activity(t.ratings(), t.movies())


DUPLICATE_TITLE_ACTIVITY_SQL = f"""
WITH wide AS ({WIDE_SQL}), dup AS ({DUPLICATE_TITLES_SQL})
SELECT w.movie_id, count(*) AS n, any_value(w.title) AS title, any_value(w.genres) AS genres
FROM wide w WHERE EXISTS (SELECT 1 FROM dup d WHERE d.movie_id IS NOT DISTINCT FROM w.movie_id)
GROUP BY w.movie_id
"""


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-rated movie or movies (ties kept) with title and tag set."""
    t = RatingTables(spark, data_dir)
    return profile.most_rated_items(t.ratings(), t.movies(), k=1)


MOST_RATED_ITEMS_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS rk FROM c)
SELECT r.movie_id, r.n, m.title, m.genres FROM r LEFT JOIN movies m ON r.movie_id = m.movie_id WHERE rk <= 1
"""


def top_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent star values, ties kept, with their rank."""
    return profile.top_rating_values(RatingTables(spark, data_dir).ratings(), k=5)


TOP_RATING_VALUES_SQL = """
SELECT rating, n, rk::INT AS rank FROM (
  SELECT rating, n, rank() OVER (ORDER BY n DESC) AS rk
  FROM (SELECT rating, count(*) AS n FROM ratings GROUP BY rating)) WHERE rk <= 5
"""


def quiz_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the descriptive questions about stored ratings."""
    t = RatingTables(spark, data_dir)
    return profile.quiz_answers(t.ratings(), t.movies())


QUIZ_ANSWERS_SQL = f"""
WITH wide AS ({WIDE_SQL})
SELECT 'rows' AS question, count(*)::DOUBLE AS answer FROM wide
UNION ALL SELECT 'columns', 6.0
UNION ALL SELECT 'rating_0', count(*)::DOUBLE FROM wide WHERE rating = 0
UNION ALL SELECT 'rating_3', count(*)::DOUBLE FROM wide WHERE rating = 3
UNION ALL SELECT 'movies', (count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END))::DOUBLE FROM wide
UNION ALL SELECT 'users', (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::DOUBLE FROM wide
UNION ALL SELECT 'tag_Drama', count(*)::DOUBLE FROM wide WHERE contains(genres, 'Drama')
UNION ALL SELECT 'tag_Comedy', count(*)::DOUBLE FROM wide WHERE contains(genres, 'Comedy')
UNION ALL SELECT 'tag_Thriller', count(*)::DOUBLE FROM wide WHERE contains(genres, 'Thriller')
UNION ALL SELECT 'tag_Romance', count(*)::DOUBLE FROM wide WHERE contains(genres, 'Romance')
UNION ALL SELECT 'whole_stars', count(*)::DOUBLE FROM wide WHERE ((rating % 1) + 1) % 1 = 0
UNION ALL SELECT 'half_stars', count(*)::DOUBLE FROM wide WHERE ((rating % 1) + 1) % 1 = 0.5
"""


def explore_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of stored ratings before modelling, one row per check."""
    t = RatingTables(spark, data_dir)
    return profile.explore_ratings(t.ratings(), t.movies())


EXPLORE_RATINGS_SQL = f"""
WITH wide AS ({WIDE_SQL})
SELECT 'users' AS "check", (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS value FROM wide
UNION ALL SELECT 'movies', (count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END))::BIGINT FROM wide
UNION ALL SELECT 'titles', (count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END))::BIGINT FROM wide
UNION ALL SELECT 'shared_title_movies', count(*)::BIGINT FROM ({DUPLICATE_TITLES_SQL})
UNION ALL SELECT 'null_user_id', count(*)::BIGINT FROM wide WHERE user_id IS NULL
UNION ALL SELECT 'null_movie_id', count(*)::BIGINT FROM wide WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*)::BIGINT FROM wide WHERE rating IS NULL
UNION ALL SELECT 'null_rated_at', count(*)::BIGINT FROM wide WHERE rated_at IS NULL
UNION ALL SELECT 'null_title', count(*)::BIGINT FROM wide WHERE title IS NULL
UNION ALL SELECT 'null_genres', count(*)::BIGINT FROM wide WHERE genres IS NULL
"""


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue movie: title, tags, rating count, mean rating and offset."""
    t = RatingTables(spark, data_dir)
    return profile.movie_profile(t.ratings(), t.movies())


MOVIE_PROFILE_SQL = """
WITH t AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
mu AS (SELECT avg(rating) AS mu FROM t),
s AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM t GROUP BY movie_id)
SELECT m.movie_id, m.title, m.genres, coalesce(s.n, 0)::BIGINT AS n, s.mean_rating,
       s.mean_rating - (SELECT mu FROM mu) AS b_i
FROM movies m LEFT JOIN s ON m.movie_id = s.movie_id
"""


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rating count, mean rating and fitted user offset."""
    return profile.user_profile(RatingTables(spark, data_dir).ratings())


USER_PROFILE_SQL = """
WITH t AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
mu AS (SELECT avg(rating) AS mu FROM t),
bi AS (SELECT movie_id, avg(rating - (SELECT mu FROM mu)) AS b_i FROM t GROUP BY movie_id),
s AS (SELECT t.user_id, count(*) AS n, avg(t.rating) AS mean_rating,
             avg(t.rating - (SELECT mu FROM mu) - bi.b_i) AS b_u
      FROM t JOIN bi ON t.movie_id = bi.movie_id GROUP BY t.user_id)
SELECT u.user_id, coalesce(s.n, 0)::BIGINT AS n, s.mean_rating, s.b_u
FROM (SELECT DISTINCT user_id FROM ratings) u LEFT JOIN s ON s.user_id IS NOT DISTINCT FROM u.user_id
"""
