"""Streaming jobs over a data folder's rating feed.

Each job keeps its checkpoint and tables in a folder under the session's
work folder named after the feed it reads, so calling it again resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.keys import training_rows
from ..session import job_dir
from ..sources.tables import RatingTables
from ..streaming import jobs


# Files per micro-batch: a large feed folder is processed in several bounded
# batches rather than one.
MAX_FILES_PER_TRIGGER = 1000


def _feed(spark: SparkSession, data_dir: str) -> tuple[RatingTables, str]:
    t = RatingTables(spark, data_dir)
    return t, t.path("rating_feed")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed event appended once to a stored ratings table."""
    _, feed = _feed(spark, data_dir)
    folder = job_dir(spark, "streams/feed_ingest", feed)
    return jobs.ingest_feed(spark, feed, folder, MAX_FILES_PER_TRIGGER)


def stream_item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean rating per movie over the feed."""
    _, feed = _feed(spark, data_dir)
    folder = job_dir(spark, "streams/item_activity", feed)
    return jobs.item_activity(spark, feed, folder, MAX_FILES_PER_TRIGGER)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean rating per user over the feed."""
    _, feed = _feed(spark, data_dir)
    folder = job_dir(spark, "streams/user_activity", feed)
    return jobs.user_activity(spark, feed, folder, MAX_FILES_PER_TRIGGER)


def stream_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per rating value over the feed."""
    _, feed = _feed(spark, data_dir)
    folder = job_dir(spark, "streams/rating_distribution", feed)
    return jobs.rating_distribution(spark, feed, folder, MAX_FILES_PER_TRIGGER)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving ratings per UTC day on which they were given."""
    _, feed = _feed(spark, data_dir)
    folder = job_dir(spark, "streams/daily_counts", feed)
    return jobs.daily_counts(spark, feed, folder, MAX_FILES_PER_TRIGGER)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving rating scored by the item and user effect model."""
    t, feed = _feed(spark, data_dir)
    return jobs.score_feed(spark, training_rows(t.ratings()), feed,
                           job_dir(spark, "streams/score_feed", feed), MAX_FILES_PER_TRIGGER)


def stream_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie effects refitted over stored ratings plus the deduplicated feed."""
    t, feed = _feed(spark, data_dir)
    return jobs.item_effects(spark, training_rows(t.ratings()), feed,
                             job_dir(spark, "streams/item_effects", feed), MAX_FILES_PER_TRIGGER)


def stream_learn_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving rating scored with what the user's earlier arrivals tell, so that new users soon get
    predictions of their own."""
    t, feed = _feed(spark, data_dir)
    return jobs.learn_users(spark, training_rows(t.ratings()), feed, job_dir(spark, "streams/learn_users", feed),
                            max_files_per_trigger=MAX_FILES_PER_TRIGGER)


_EVENTS_SQL = "e AS (SELECT DISTINCT * FROM rating_feed)"

STREAM_FEED_INGEST_SQL = "SELECT DISTINCT * FROM rating_feed"

STREAM_ITEM_ACTIVITY_SQL = f"""WITH {_EVENTS_SQL}
SELECT movie_id, count(*) AS n_events, count(rating) AS n_rated, avg(rating) AS mean_rating FROM e GROUP BY movie_id
"""

STREAM_USER_ACTIVITY_SQL = f"""WITH {_EVENTS_SQL}
SELECT user_id, count(*) AS n_events, count(rating) AS n_rated, avg(rating) AS mean_rating FROM e GROUP BY user_id
"""

STREAM_RATING_DISTRIBUTION_SQL = f"""WITH {_EVENTS_SQL}
SELECT rating, count(*) AS n FROM e WHERE rating IS NOT NULL GROUP BY rating
"""

STREAM_DAILY_COUNTS_SQL = f"""WITH {_EVENTS_SQL}
SELECT CAST(rated_at AS DATE) AS day, count(*) AS n_events, avg(rating) AS mean_rating
FROM e WHERE rated_at IS NOT NULL GROUP BY 1
"""

STREAM_SCORE_FEED_SQL = f"""WITH {_EVENTS_SQL},
t AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
mu AS (SELECT avg(rating) AS mu FROM t),
bi AS (SELECT movie_id, avg(rating - (SELECT mu FROM mu)) AS b_i FROM t GROUP BY movie_id),
bu AS (SELECT t.user_id, avg(t.rating - (SELECT mu FROM mu) - bi.b_i) AS b_u
       FROM t JOIN bi ON t.movie_id = bi.movie_id GROUP BY t.user_id),
p AS (SELECT e.event_id, e.rating, (SELECT mu FROM mu) + bi.b_i + bu.b_u AS prediction
      FROM e LEFT JOIN bi ON e.movie_id = bi.movie_id LEFT JOIN bu ON e.user_id = bu.user_id)
SELECT event_id, prediction, rating - prediction AS error FROM p
"""

STREAM_ITEM_EFFECTS_SQL = f"""WITH {_EVENTS_SQL},
pool AS (SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
         UNION ALL SELECT movie_id, rating FROM e WHERE rating IS NOT NULL),
mu AS (SELECT avg(rating) AS mu FROM pool)
SELECT movie_id, count(*) AS n, avg(rating) - (SELECT mu FROM mu) AS b_i, (SELECT mu FROM mu) AS mu
FROM pool GROUP BY movie_id
"""

STREAM_LEARN_USERS_SQL = f"""WITH {_EVENTS_SQL},
t AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
mu AS (SELECT avg(rating) AS mu FROM t),
bi AS (SELECT movie_id, avg(rating - (SELECT mu FROM mu)) AS b_i FROM t GROUP BY movie_id),
known AS (SELECT e.*, (SELECT mu FROM mu) + coalesce(b_i, 0) AS known FROM e LEFT JOIN bi USING (movie_id)),
stored AS (SELECT user_id, count(*) AS n, sum(rating - (SELECT mu FROM mu) - b_i) AS s FROM t JOIN bi USING (movie_id) GROUP BY user_id),
past AS (SELECT event_id, user_id, known, count(rating) OVER w AS n, coalesce(sum(rating - known) OVER w, 0) AS s FROM known
         WINDOW w AS (PARTITION BY user_id ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT event_id, past.n + coalesce(stored.n, 0) AS n_past, known + (past.s + coalesce(stored.s, 0)) / (past.n + coalesce(stored.n, 0) + 2) AS prediction
FROM past LEFT JOIN stored USING (user_id)
"""
