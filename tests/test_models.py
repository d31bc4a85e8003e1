"""Bias and tag models on a worked example small enough to check by hand."""

import math

import pytest
from pyspark.sql import functions as F

from ratingkit.models import bias
from ratingkit.models import evaluation as ev
from ratingkit.operators.merge import rerating_noise

MOVIES = [(10, "Ten (2001)", "A|B"), (20, "Twenty (2002)", "A"), (30, "Thirty (2003)", "B|C"),
          (40, "Forty (2004)", "(no genres listed)")]
TRAIN = [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 3.0), (2, 30, 2.0), (3, 20, 3.0), (3, 30, 4.0), (3, 40, 3.5)]
TEST = [(1, 1, 30, 4.0), (2, 2, 20, 2.5), (3, 3, 10, 4.5), (4, 1, 40, 4.0)]

# Expected predictions per test event, worked out by hand.
EXPECTED = {
    "global_mean": [3.5, 3.5, 3.5, 3.5],
    "item": [3.0, 3.5, 4.0, 3.5],
    "item_user": [3.75, 2.5, 25 / 6, 4.25],
    ("regularized_item", 1.0): [19 / 6, 3.5, 23 / 6, 3.5],
    ("user_tag", 0.0): [3.875, 2.5, 4.25, 4.25],
    ("user_tag", 1.0): [3.8125, 2.5, 4.208333333, 4.25],
}
EXPECTED_RMSE = {"global_mean": 0.790569, "item": 0.790569, "item_user": 0.242956,
                 ("regularized_item", 1.0): 0.772802, ("user_tag", 0.0): 0.1875, ("user_tag", 1.0): 0.213732}


@pytest.fixture(scope="module")
def frames(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")
    train = spark.createDataFrame(TRAIN, "user_id long, movie_id long, rating double").withColumn(
        "rated_at", F.lit(None).cast("timestamp"))
    test = spark.createDataFrame(TEST, "event_id long, user_id long, movie_id long, rating double")
    return train, movies, test


@pytest.mark.parametrize("kind", list(EXPECTED))
def test_worked_example_predictions(spark, frames, kind):
    train, movies, test = frames
    name, lam = (kind, 0.0) if isinstance(kind, str) else kind
    rows = bias.with_tag_inputs(test, bias.fit_tag_model(train, movies))
    got = {r["event_id"]: r["p"] for r in rows.select("event_id", bias.predictions(rows, name, lam).alias("p")).collect()}
    for event, want in zip([1, 2, 3, 4], EXPECTED[kind]):
        assert got[event] == pytest.approx(want, abs=1e-6)
    rmse = rows.agg(ev.rmse_of(bias.predictions(rows, name, lam)).alias("r")).collect()[0]["r"]
    assert rmse == pytest.approx(EXPECTED_RMSE[kind], abs=1e-6)


def test_effects_and_residuals(frames):
    train, movies, _ = frames
    effects = bias.fit_bias(train)
    b_i = {r["movie_id"]: r["b_i"] for r in effects.items.collect()}
    assert b_i == pytest.approx({10: 0.5, 20: 0.0, 30: -0.5, 40: 0.0})
    b_u = {r["user_id"]: r["b_u"] for r in effects.users.collect()}
    assert b_u == pytest.approx({1: 0.75, 2: -1.0, 3: 1 / 6})
    res = sorted((r["user_id"], r["movie_id"], r["residual"]) for r in bias.residuals(train, effects).collect())
    want = sorted(zip([u for u, _, _ in TRAIN], [i for _, i, _ in TRAIN], [0.25, -0.25, 0, 0, -2 / 3, 5 / 6, -1 / 6]))
    for (u, i, r), (wu, wi, wr) in zip(res, want):
        assert (u, i) == (wu, wi) and r == pytest.approx(wr, abs=1e-9)
    per_user = bias.residuals(train, effects).groupBy("user_id").agg(F.avg("residual").alias("m")).collect()
    assert all(abs(r["m"]) < 1e-9 for r in per_user)


def test_unknown_user_or_movie_predicts_null(spark, frames):
    train, movies, _ = frames
    test = spark.createDataFrame([(9, 99, 10, 4.0), (8, 1, 99, 4.0)], "event_id long, user_id long, movie_id long, rating double")
    rows = bias.with_tag_inputs(test, bias.fit_tag_model(train, movies))
    preds = rows.select(bias.predictions(rows, "user_tag", 0.0).alias("p")).collect()
    assert all(r["p"] is None for r in preds)
    assert rows.agg(ev.rmse_of(bias.predictions(rows, "item_user")).alias("r")).collect()[0]["r"] is None


def test_curves_equal_separate_fits(frames):
    train, movies, test = frames
    model = bias.fit_tag_model(train, movies)
    rows = ev.scoreable(test, model)
    grid = [0.0, 0.5, 1.0, 2.5]
    curve = {r["lambda"]: r["rmse"] for r in ev.tag_lambda_curve(rows, grid).collect()}
    items = {r["lambda"]: r["rmse"] for r in ev.item_lambda_curve(rows, grid).collect()}
    for lam in grid:
        one = rows.agg(ev.rmse_of(bias.predictions(rows, "user_tag", lam)).alias("r")).collect()[0]["r"]
        assert curve[lam] == pytest.approx(one, abs=1e-12)
        one = rows.agg(ev.rmse_of(bias.predictions(rows, "regularized_item", lam)).alias("r")).collect()[0]["r"]
        assert items[lam] == pytest.approx(one, abs=1e-12)
    plain = rows.agg(ev.rmse_of(bias.predictions(rows, "item")).alias("r")).collect()[0]["r"]
    assert items[0.0] == pytest.approx(plain, abs=1e-12)


def test_compare_models_names_and_best_lambda(frames):
    train, movies, test = frames
    out = {r["method"]: r["rmse"] for r in ev.compare_models(train, movies, test, 1.0, [0.0, 1.0]).collect()}
    assert out[ev.USER_TAG_EFFECT] == pytest.approx(0.1875, abs=1e-6)
    assert out[ev.REGULARIZED_USER_TAG_EFFECT] == pytest.approx(0.1875, abs=1e-6)
    assert out[ev.REGULARIZED_ITEM_EFFECT] == pytest.approx(0.772802, abs=1e-6)
    assert len(out) == 6


def test_best_of_curve_ties_take_smallest_lambda(spark):
    curve = spark.createDataFrame([(0.0, None), (0.5, 0.3000000000001), (1.0, 0.3), (2.0, 0.31)],
                                  "lambda double, rmse double")
    best = ev.best_of_curve(curve).collect()[0]
    assert best["lambda"] == 0.5 and not math.isnan(best["rmse"])


def test_noise_of_ratings_given_again(spark):
    day = lambda n: f"2009-01-0{n} 00:00:00"
    rows = [(1, 1, 3.0, day(1)), (1, 1, 3.0, day(1)), (1, 1, 5.0, day(2)), (1, 2, 4.0, day(1)), (2, 1, 2.0, day(1)), (2, 1, 2.0, day(3)), (2, 1, 5.0, None)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at string").withColumn("rated_at", F.col("rated_at").cast("timestamp"))
    assert tuple(rerating_noise(ratings).first()) == (2, 4, 1.0)
    assert tuple(rerating_noise(ratings.limit(1)).first()) == (0, 0, None)


def test_user_tag_sums_are_added_up_by_user(spark):
    """No task holds the sums of all users who rated one movie: rows are dealt by user before tags are counted."""
    movies = spark.createDataFrame([(1, "a", "X|Y"), (2, "b", "Y")], "movie_id long, title string, genres string")
    rows = spark.createDataFrame([(u, m, float(u)) for u in range(9) for m in (1, 1, 2)], "user_id long, movie_id long, residual double")
    stats = bias.user_tag_stats(rows, movies)
    assert sorted(map(tuple, stats.collect())) == sorted((u, tag, n, u * float(n)) for u in range(9) for tag, n in (("X", 2), ("Y", 3)))
    assert "RepartitionByExpression [user_id" in stats._jdf.queryExecution().optimizedPlan().toString()


def test_tag_model_deals_users_by_number_of_ratings(spark, frames, monkeypatch):
    """Tasks get a bounded number of ratings, not as many as fit a shuffle partition, and predictions stay."""
    train, movies, test = frames
    monkeypatch.setattr(bias, "TASK_ROWS", 1)
    model = bias.fit_tag_model(train, movies)
    assert model.tasks == len(TRAIN) + 1
    stats = bias.user_tag_stats(bias.residuals(train, model.effects), movies, model.tasks)
    rows = bias.with_tag_inputs(test, model)
    assert stats.rdd.getNumPartitions() == rows.rdd.getNumPartitions() == model.tasks
    got = {r["event_id"]: r["p"] for r in rows.select("event_id", bias.predictions(rows, "user_tag", 1.0).alias("p")).collect()}
    assert [got[event] for event in (1, 2, 3, 4)] == pytest.approx(EXPECTED["user_tag", 1.0])
