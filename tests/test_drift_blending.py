"""Month effects and blends equal direct solutions, and similar movies those of one tile."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.models import drift
from ratingkit.models.backtest import yearly_backtest
from ratingkit.models.blending import blend_by_month
from ratingkit.models.drift import rating_drift

RATINGS = "user_id long, movie_id long, rating double, rated_at timestamp"


def test_drift_matches_least_squares(spark):
    draw = random.Random(3)
    rows = [(u, draw.randrange(12), draw.choice([1.0, 2.5, 4.0, 5.0]), dt.datetime(2001, 1 + (u + draw.randrange(3)) % 9, 5))
            for u in range(30) for _ in range(draw.randint(1, 15))]
    rows += [(1, 2, 3.0, dt.datetime(2001, 2, 1))] * 40
    odd = [(1, None, 3.0, dt.datetime(2001, 2, 1)), (1, 2, None, dt.datetime(2001, 2, 1)), (1, 2, 3.0, None)]
    got = {r.month: r for r in rating_drift(spark.createDataFrame(rows + odd, RATINGS)).collect()}
    ratings, months = np.array([r[2] for r in rows]), [r[3].date().replace(day=1) for r in rows]
    parts = [np.array([[float(key == level) for level in sorted(set(keys))] for key in keys])
             for keys in ([r[0] for r in rows], [r[1] for r in rows], months)]
    design = np.hstack([np.ones((len(rows), 1)), *parts])
    solved = np.linalg.solve(design.T @ design + 2 * np.diag([0.0] + [1.0] * (design.shape[1] - 1)), design.T @ ratings)
    effects = solved[-parts[2].shape[1]:]
    levels = ratings.mean() + effects - (parts[2] @ effects).mean()
    assert sorted(got) == sorted(set(months))
    for month, level in zip(sorted(got), levels, strict=True):
        own = ratings[[m == month for m in months]]
        assert got[month].level == pytest.approx(level, abs=1e-4)
        assert got[month].n == len(own) and got[month].mean_rating == pytest.approx(own.mean())


def test_drift_shuffles_ratings_once(spark, monkeypatch):
    """The steps of the search add up ratings where they lie, whether or not the movies' effects are sent to all tasks."""
    draw = random.Random(5)
    ratings = spark.createDataFrame([(u, draw.randrange(9), draw.choice([1.0, 3.0, 5.0]), dt.datetime(2001, 1 + draw.randrange(6), 5)) for u in range(20) for _ in range(9)], RATINGS)
    plans, sums = [], drift._sums_less_users

    def planned(*args):
        found = sums(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(drift, "_sums_less_users", planned)
    sent = rating_drift(ratings).orderBy("month").collect()
    assert len(plans) > 2 and all("hashpartitioning(user_id" not in plan and "hashpartitioning(movie_id" not in plan for plan in plans)
    monkeypatch.setattr(drift, "SENT_MOVIES", 0)
    assert [r.level for r in rating_drift(ratings).orderBy("month").collect()] == pytest.approx([r.level for r in sent], abs=1e-6)


def test_drift_without_ratings(spark):
    assert rating_drift(spark.createDataFrame([], RATINGS)).count() == 0


def test_blend_matches_regression_on_earlier_months(spark):
    draw = np.random.default_rng(5)
    month = np.repeat([1, 2, 4], [40, 30, 20])
    rating = draw.normal(3.5, 1, 90)
    values = np.stack([np.full(90, 3.5), rating + draw.normal(0, 1, 90), rating / 2 + draw.normal(0, 0.3, 90)], axis=1)
    values = np.hstack([values, values[:, 1:2]])  # two methods agree
    rows = spark.createDataFrame([(dt.datetime(2009, int(m), 3), float(r), *map(float, v)) for m, r, v in zip(month, rating, values, strict=True)],
                                 "received_at timestamp, rating double, a double, b double, c double, d double")
    got = blend_by_month(rows, [F.col(c) for c in "abcd"]).orderBy("month").collect()
    assert [(r.month.month, r.n_past, r.n_scored) for r in got] == [(2, 40, 30), (4, 70, 20)]
    for row in got:
        past, now = month < row.month.month, month == row.month.month
        design = np.hstack([np.ones((past.sum(), 1)), values[past]])
        solved = np.linalg.solve(design.T @ design + np.diag([0.0, 1, 1, 1, 1]), design.T @ rating[past])
        blend = solved[0] + values[now] @ solved[1:]
        assert row.rmse_blend == pytest.approx(np.sqrt(np.mean((rating[now] - blend) ** 2)))
        assert row.rmse_best == pytest.approx(np.sqrt(np.mean((rating[now, None] - values[now]) ** 2, axis=0)).min())
    assert blend_by_month(rows.limit(0), [F.col("a")]).count() == 0


def test_backtest_shuffles_ratings_once_for_all_years(spark):
    """Many years don't multiply the rows that are shuffled, and each year's error is that of its own fit."""
    draw = random.Random(6)
    rows = [(u, draw.randrange(8), draw.choice([1.0, 2.5, 4.0, 5.0]), dt.datetime(1990 + draw.randrange(12), 5, 5)) for u in range(20) for _ in range(12)]
    found = yearly_backtest(spark.createDataFrame(rows, RATINGS))
    got = {r.year: r for r in found.collect()}
    for year in {r[3].year for r in rows}:
        past, errors = [r for r in rows if r[3].year < year], []
        mean = lambda values: sum(values) / len(values)
        b_i = {m: mean([r[2] for r in past if r[1] == m]) for m in {r[1] for r in past}}
        b_u = {u: mean([r[2] - b_i[r[1]] for r in past if r[0] == u]) for u in {r[0] for r in past}}
        errors = [(r[2] - b_i[r[1]] - b_u[r[0]]) ** 2 for r in rows if r[3].year == year and r[0] in b_u and r[1] in b_i]
        assert (got[year].n_train, got[year].n_scored) == (len(past), len(errors))
        assert got[year].rmse == (pytest.approx(mean(errors) ** 0.5) if errors else None)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") > plan.index("Generate posexplode")  # further down, so before it
