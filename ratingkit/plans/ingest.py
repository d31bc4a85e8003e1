"""Jobs that read raw text releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.sampling import holdout_report
from ..scratch import saved
from ..session import job_dir
from ..sources.files import state_of
from ..sources.release import ingest_release
from ..sources.tables import RatingTables
from ..sources.text import parse_catalog_lines, parse_rating_lines
from .sampling import HOLDOUT_FRACTION, OUTER_SEED


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines as typed ratings, keyed by file and line number."""
    return parse_rating_lines(RatingTables(spark, data_dir).rating_lines())[0]


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that are not valid ratings, with the reason."""
    return parse_rating_lines(RatingTables(spark, data_dir).rating_lines())[1]


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed catalogue row per movie id from the raw catalogue lines."""
    return parse_catalog_lines(RatingTables(spark, data_dir).movie_lines())[0]


def catalog_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines without a numeric id, and blank lines."""
    return parse_catalog_lines(RatingTables(spark, data_dir).movie_lines())[1]


def catalog_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids given on several valid catalogue lines, with the winning line."""
    return parse_catalog_lines(RatingTables(spark, data_dir).movie_lines())[2]


def load_release(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Ingest the raw release into development and a 10% validation holdout.

    A finished ingest is reused as long as the release's files stay the same, unless ``force`` is set.
    """
    t = RatingTables(spark, data_dir)
    out = job_dir(spark, "release", t.path("rating_lines"))
    source = state_of(spark, t.path("rating_lines"), t.path("movie_lines"))
    return ingest_release(t.rating_lines(), t.movie_lines(), out, HOLDOUT_FRACTION, OUTER_SEED, source, force)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the release's validation holdout came about, by rating stratum."""
    valid = parse_rating_lines(RatingTables(spark, data_dir).rating_lines())[0]
    return holdout_report(saved(valid), HOLDOUT_FRACTION, OUTER_SEED, key_cols=["file_name", "line_no"])


_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS s FROM rating_lines),
f AS (SELECT file_name, line_no, string_split(s, '::') AS p FROM l),
v AS (SELECT file_name, line_no, trim(p[1]) AS u, trim(p[2]) AS m, trim(p[3]) AS r, trim(p[4]) AS t
      FROM f WHERE len(p) = 4)
"""

READ_RATINGS_SQL = _LINES_SQL + """
SELECT file_name, line_no, u::BIGINT AS user_id, m::BIGINT AS movie_id, r::DOUBLE AS rating,
       make_timestamp(t::BIGINT * 1000000) AS rated_at
FROM v
WHERE regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
  AND regexp_full_match(t, '[+-]?[0-9]+')
  AND regexp_full_match(r, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND r::DOUBLE BETWEEN 0.5 AND 5 AND r::DOUBLE * 2 = floor(r::DOUBLE * 2)
"""

READ_CATALOG_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS s FROM movie_lines),
a AS (SELECT file_name, line_no, s, strpos(s, '::') AS i FROM l),
b AS (SELECT file_name, line_no, s,
             CASE WHEN i > 0 THEN substr(s, 1, i - 1) ELSE s END AS id,
             CASE WHEN i > 0 THEN substr(s, i + 2) ELSE '' END AS rest FROM a),
c AS (SELECT file_name, line_no, s, trim(id) AS id,
             CASE WHEN strpos(rest, '::') > 0 THEN substr(rest, 1, strpos(rest, '::') - 1) ELSE rest END AS title,
             CASE WHEN strpos(rest, '::') > 0 THEN substr(rest, strpos(rest, '::') + 2) ELSE '' END AS genres
      FROM b),
ok AS (SELECT id::BIGINT AS movie_id, title, genres, file_name, line_no FROM c
       WHERE trim(s) <> '' AND regexp_full_match(id, '[+-]?[0-9]+'))
SELECT movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file_name, line_no) AS rn FROM ok) WHERE rn = 1
"""
