"""Streaming jobs: exactly-once results across a stop and a restart."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ratingkit.sources.tables import FEED_SCHEMA
from ratingkit.streaming import jobs

T0 = dt.datetime(2009, 7, 1)


def _event(i, copy_of=None, late_days=0, rating=3.5):
    # Made-up feed rows; a copy repeats an earlier event exactly.
    e = copy_of if copy_of is not None else i
    received = T0 + dt.timedelta(hours=e)
    rated = received - dt.timedelta(days=late_days)
    return (e, received, 100 + e % 3, 7 if e % 2 else 8, rating if e % 5 else None, rated)


def _write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(1.1)


@pytest.fixture()
def feed_dir(spark):
    return tempfile.mkdtemp(prefix="feed-")


def _expected(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    return sorted(seen.values())


def test_ingest_survives_restart(spark, feed_dir):
    part1 = [_event(i) for i in range(1, 11)] + [_event(0, copy_of=3)]
    part2 = [_event(i, late_days=30) for i in range(11, 16)] + [_event(0, copy_of=1), _event(0, copy_of=12)]
    part3 = [_event(0, copy_of=2)] + [_event(i) for i in range(200, 203)]
    work = tempfile.mkdtemp(prefix="ingest-")
    _write_part(spark, feed_dir, "p1", part1)
    first = jobs.ingest_feed(spark, feed_dir + "/*", work, max_files_per_trigger=1)
    assert first.count() == 10
    _write_part(spark, feed_dir, "p2", part2)
    _write_part(spark, feed_dir, "p3", part3)
    final = jobs.ingest_feed(spark, feed_dir + "/*", work, max_files_per_trigger=1)
    want = _expected(part1 + part2 + part3)
    got = sorted(tuple(r) for r in final.collect())
    assert got == want
    again = jobs.ingest_feed(spark, feed_dir + "/*", work, max_files_per_trigger=1)
    assert again.count() == len(want)


def test_running_aggregates_do_not_double_count(spark, feed_dir):
    part1 = [_event(i) for i in range(1, 21)]
    part2 = [_event(0, copy_of=i) for i in range(1, 21, 3)] + [_event(i, late_days=40) for i in range(21, 31)]
    work = tempfile.mkdtemp(prefix="agg-")
    _write_part(spark, feed_dir, "p1", part1)
    jobs.item_activity(spark, feed_dir + "/*", work + "/a")
    jobs.daily_counts(spark, feed_dir + "/*", work + "/d")
    _write_part(spark, feed_dir, "p2", part2)
    act = {r["movie_id"]: (r["n_events"], r["n_rated"]) for r in jobs.item_activity(spark, feed_dir + "/*", work + "/a").collect()}
    rows = _expected(part1 + part2)
    want = {}
    for r in rows:
        n, k = want.get(r[3], (0, 0))
        want[r[3]] = (n + 1, k + (r[4] is not None))
    assert act == want
    days = {r["day"]: r["n_events"] for r in jobs.daily_counts(spark, feed_dir + "/*", work + "/d").collect()}
    want_days = {}
    for r in rows:
        want_days[r[5].date()] = want_days.get(r[5].date(), 0) + 1
    assert days == want_days


def test_item_effects_pool_stored_and_feed(spark, feed_dir):
    _write_part(spark, feed_dir, "p1", [_event(i) for i in range(1, 8)] + [_event(0, copy_of=2)])
    train = spark.createDataFrame([(1, 7, 4.0), (2, 9, 2.0)], "user_id long, movie_id long, rating double")
    out = {r["movie_id"]: r for r in jobs.item_effects(spark, train, feed_dir + "/*", tempfile.mkdtemp()).collect()}
    pool = [4.0, 2.0] + [3.5 for i in range(1, 8) if i % 5]
    mu = sum(pool) / len(pool)
    assert out[9]["n"] == 1 and out[9]["b_i"] == pytest.approx(2.0 - mu)
    assert out[7]["mu"] == pytest.approx(mu)
    assert sum(r["n"] for r in out.values()) == len(pool)
