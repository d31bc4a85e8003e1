"""Fit the baseline and tag predictors on stored ratings and score arriving ones.

Training rows are stored ratings with a movie id and a rating (repeats
count each time); test rows are the distinct events of the rating feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import backtest, bias, blending, drift
from ..models import evaluation as ev
from ..operators import keys, results, sampling
from ..operators.ranking import top_k_with_ties
from ..operators.wide import RATING_COLUMNS
from ..scratch import saved
from ..session import job_dir
from ..sources.tables import RatingTables
from .sampling import BOOTSTRAP_FRACTION, BOOTSTRAP_REPLICATES, HOLDOUT_FRACTION, INNER_SEED, OUTER_SEED

# Penalty of the shrunken item model when it is not tuned.
ITEM_LAMBDA = 2.0


def _train(t: RatingTables) -> DataFrame:
    return keys.training_rows(t.ratings())


def _events(t: RatingTables) -> DataFrame:
    return keys.distinct_events(t.feed())


def predict_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arriving rating predicted as the mean stored rating."""
    t = RatingTables(spark, data_dir)
    mu = bias.global_mean(_train(t))
    return _events(t).select("event_id", mu.alias("prediction"))


def _item_predictions(t: RatingTables, lam: float) -> DataFrame:
    train = _train(t)
    mu = bias.global_mean(train)
    items = saved(bias.item_effects(train, mu, lam))  # as a table, it lets Spark split a much-rated movie
    return _events(t).join(items, "movie_id", "left").select("event_id", (mu + F.col("b_i")).alias("prediction"))


def predict_item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus the movie's mean offset."""
    return _item_predictions(RatingTables(spark, data_dir), 0.0)


def predict_regularized_item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus the movie's offset shrunk with penalty 2."""
    return _item_predictions(RatingTables(spark, data_dir), ITEM_LAMBDA)


def predict_item_user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus movie and user offsets, fitted in that order."""
    t = RatingTables(spark, data_dir)
    effects = bias.fit_bias(_train(t))
    rows = bias.with_effects(_events(t), effects)
    return rows.select("event_id", bias.predictions(rows, "item_user").alias("prediction"))


def predict_user_tag_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, movie and user offsets plus the user's mean tag effect (penalty 0)."""
    t = RatingTables(spark, data_dir)
    model = bias.fit_tag_model(_train(t), t.movies())
    rows = bias.with_tag_inputs(_events(t), model)
    return rows.select("event_id", bias.predictions(rows, "user_tag", 0.0).alias("prediction"))


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's offset from the global mean and its rating count."""
    train = _train(RatingTables(spark, data_dir))
    mu = bias.global_mean(train)
    return bias.item_effects(train, mu).select("movie_id", "n_i", "b_i", mu.alias("mu"))


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's offset after the global mean and movie offsets."""
    effects = bias.fit_bias(_train(RatingTables(spark, data_dir)))
    return effects.users


def bias_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training rating's residual after mean, movie and user offsets."""
    train = _train(RatingTables(spark, data_dir))
    return bias.residuals(train, bias.fit_bias(train)).select(*RATING_COLUMNS, "residual")


def user_tag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean residual over movies carrying each tag (penalty 0)."""
    t = RatingTables(spark, data_dir)
    train = _train(t)
    effects = bias.fit_bias(train)
    stats = bias.user_tag_stats(bias.residuals(train, effects), t.movies(), bias.user_tasks(effects))
    return bias.user_tag_effects(stats, 0.0)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the six baseline and tag predictors on the arriving ratings."""
    t = RatingTables(spark, data_dir)
    return ev.compare_models(_train(t), t.movies(), _events(t), ITEM_LAMBDA)


def item_lambda_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the shrunken item model on arriving ratings for each penalty."""
    t = RatingTables(spark, data_dir)
    effects = bias.fit_bias(_train(t))
    rows = bias.with_effects(_events(t).filter(F.col("rating").isNotNull()), effects)
    rows = rows.filter(F.col("b_i").isNotNull() & F.col("b_u").isNotNull())
    return ev.item_lambda_curve(rows)


def tune_tag_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the user tag model on arriving ratings for each tag penalty."""
    t = RatingTables(spark, data_dir)
    return ev.tune_tag_lambda(_train(t), t.movies(), _events(t))


def best_tag_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag penalty with the lowest score on the tuning curve."""
    return ev.best_of_curve(tune_tag_lambda(spark, data_dir))


def _bootstrap_curve(t: RatingTables) -> DataFrame:
    curve = ev.bootstrap_item_lambda_curve(_train(t), BOOTSTRAP_REPLICATES, OUTER_SEED, BOOTSTRAP_FRACTION)
    return saved(curve)  # one row for each penalty, read twice


def tune_item_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bootstrap RMSE of the shrunken item model per penalty; ``chosen``
    marks the lowest (the smallest penalty on ties)."""
    curve = _bootstrap_curve(RatingTables(spark, data_dir))
    best = ev.best_of_curve(curve).select(F.col("lambda").alias("_best"))
    return curve.join(best, F.col("lambda") == F.col("_best"), "left").select(
        "lambda", "rmse", F.col("_best").isNotNull().alias("chosen"))


def tuned_item_bias_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken item model refitted with the bootstrap-chosen penalty."""
    t = RatingTables(spark, data_dir)
    best = ev.best_of_curve(_bootstrap_curve(t)).first()
    lam = float(best["lambda"]) if best else 0.0
    return _item_predictions(t, lam).select("event_id", F.lit(lam).alias("lambda"), "prediction")


def inner_split(spark: SparkSession, t: RatingTables) -> tuple[DataFrame, DataFrame]:
    """Inner train and test of stored ratings (seed 7), written once."""
    df = keys.training_rows(t.ratings_keyed())
    split = saved(sampling.holdout_split(df, HOLDOUT_FRACTION, INNER_SEED, key_cols=["rating_key"]))
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return train, test


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag penalty tuned on an inner split, tag model refitted on all stored
    ratings and scored once on the arriving ratings."""
    t = RatingTables(spark, data_dir)
    movies = t.movies()
    inner_train, inner_test = inner_split(spark, t)
    best = ev.best_of_curve(ev.tune_tag_lambda(inner_train, movies, inner_test)).collect()
    lam = float(best[0]["lambda"]) if best else 0.0
    model = bias.fit_tag_model(_train(t), movies)
    rows = ev.scoreable(_events(t), model)
    pred = bias.predictions(rows, "user_tag", lam)
    return rows.agg(F.lit(lam).alias("lambda"), F.count(F.lit(1)).alias("n_scored"),
                    F.sqrt(F.avg(ev.squared_error(pred))).alias("rmse"))


def worst_miss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history of the user(s) whose arriving rating the tag model most underpredicted."""
    t = RatingTables(spark, data_dir)
    model = bias.fit_tag_model(_train(t), t.movies())
    rows = bias.with_tag_inputs(_events(t), model)
    scored = rows.select("user_id", (F.col("rating") - bias.predictions(rows, "user_tag", 0.0)).alias("error"))
    scored = scored.filter(F.col("error").isNotNull())
    # Ranked in one pass and rounded, as a second evaluation could add up the same numbers differently.
    worst = top_k_with_ties(scored.select("user_id", F.round("error", 9).alias("error")), "error", 1)
    users = worst.select("user_id").distinct()
    return t.ratings().join(users, "user_id", "left_semi").select(*RATING_COLUMNS)


def _method_predictions(t: RatingTables) -> DataFrame:
    return ev.method_predictions(_train(t), t.movies(), _events(t), ITEM_LAMBDA)


def error_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predictor's error by how often a movie was rated, which shows where shrinking and user
    effects help."""
    return ev.error_by_popularity(_method_predictions(RatingTables(spark, data_dir)))


def method_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more accurate one predictor is than another on the same arriving ratings, with a standard
    error that tells real differences from chance."""
    t = RatingTables(spark, data_dir)
    return ev.method_differences(*ev.scored_methods(_train(t), t.movies(), _events(t), ITEM_LAMBDA))


def record_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every predictor's predictions, stored beside its score, so that questions about errors need no
    refit. Running the job again replaces them."""
    t = RatingTables(spark, data_dir)
    return results.record_predictions(_method_predictions(t), job_dir(spark, "predictions", t.path("ratings")))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's ratings scored by the movie and user effect model of all earlier years."""
    return backtest.yearly_backtest(RatingTables(spark, data_dir).ratings())


def blend_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a blend of the six predictors, learned on earlier arrivals, beats the best one of them."""
    t = RatingTables(spark, data_dir)
    rows, methods = ev.scored_methods(_train(t), t.movies(), _events(t), ITEM_LAMBDA)
    return blending.blend_by_month(rows, list(methods.values()))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the level of ratings moved from month to month, apart from the changing mix of movies and users."""
    return drift.rating_drift(RatingTables(spark, data_dir).ratings())


# Reference SQL --------------------------------------------------------------

BASE_SQL = """
t AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
e AS (SELECT DISTINCT * FROM rating_feed),
mu AS (SELECT avg(rating) AS mu FROM t),
bi AS (SELECT movie_id, count(*) AS n_i, sum(rating) AS s_i, avg(rating - (SELECT mu FROM mu)) AS b_i
       FROM t GROUP BY movie_id),
bu AS (SELECT t.user_id, count(*) AS n_u, avg(t.rating - (SELECT mu FROM mu) - bi.b_i) AS b_u
       FROM t JOIN bi ON t.movie_id = bi.movie_id GROUP BY t.user_id),
res AS (SELECT t.*, t.rating - (SELECT mu FROM mu) - bi.b_i - bu.b_u AS residual
        FROM t JOIN bi ON t.movie_id = bi.movie_id JOIN bu ON t.user_id = bu.user_id),
mt AS (SELECT movie_id, unnest(list_distinct(list_filter(list_transform(string_split(genres, '|'),
         lambda x: trim(x)), lambda x: x <> '' AND x <> '(no genres listed)'))) AS tag FROM movies),
nt AS (SELECT movie_id, count(*) AS n_tags FROM mt GROUP BY movie_id),
uts AS (SELECT res.user_id, mt.tag, count(*) AS n, sum(res.residual) AS s
        FROM res JOIN mt ON res.movie_id = mt.movie_id GROUP BY res.user_id, mt.tag)
"""

PREDICT_GLOBAL_MEAN_SQL = f"WITH {BASE_SQL} SELECT event_id, (SELECT mu FROM mu) AS prediction FROM e"

PREDICT_ITEM_BIAS_SQL = f"""WITH {BASE_SQL}
SELECT e.event_id, (SELECT mu FROM mu) + bi.b_i AS prediction FROM e LEFT JOIN bi ON e.movie_id = bi.movie_id
"""

PREDICT_REGULARIZED_ITEM_BIAS_SQL = f"""WITH {BASE_SQL}
SELECT e.event_id, (SELECT mu FROM mu) + (bi.s_i - bi.n_i * (SELECT mu FROM mu)) / (bi.n_i + 2) AS prediction
FROM e LEFT JOIN bi ON e.movie_id = bi.movie_id
"""

PREDICT_ITEM_USER_BIAS_SQL = f"""WITH {BASE_SQL}
SELECT e.event_id, (SELECT mu FROM mu) + bi.b_i + bu.b_u AS prediction
FROM e LEFT JOIN bi ON e.movie_id = bi.movie_id LEFT JOIN bu ON e.user_id = bu.user_id
"""

ITEM_EFFECTS_SQL = f"WITH {BASE_SQL} SELECT movie_id, n_i, b_i, (SELECT mu FROM mu) AS mu FROM bi"

USER_EFFECTS_SQL = f"WITH {BASE_SQL} SELECT user_id, n_u, b_u FROM bu"

BIAS_RESIDUALS_SQL = f"WITH {BASE_SQL} SELECT user_id, movie_id, rating, rated_at, residual FROM res"

USER_TAG_EFFECTS_SQL = f"WITH {BASE_SQL} SELECT user_id, tag, n, s / (n + 0) AS effect FROM uts"

# The tag term in dense form: every (event, tag of its movie) pair, with the
# user's effect for that tag or 0, averaged over all the movie's tags.
_TAG_PRED_SQL = """
bg AS (SELECT e.event_id, lam.l,
              CASE WHEN count(mt.tag) = 0 THEN 0 ELSE sum(coalesce(u.s / (u.n + lam.l), 0)) / count(mt.tag) END AS b_g
       FROM e CROSS JOIN lam LEFT JOIN mt ON e.movie_id = mt.movie_id
       LEFT JOIN uts u ON u.user_id = e.user_id AND u.tag = mt.tag
       GROUP BY e.event_id, lam.l),
pred AS (SELECT e.event_id, e.user_id, e.rating, bg.l AS "lambda",
                (SELECT mu FROM mu) + bi.b_i + bu.b_u + bg.b_g AS prediction
         FROM e LEFT JOIN bi ON e.movie_id = bi.movie_id LEFT JOIN bu ON e.user_id = bu.user_id
         JOIN bg ON bg.event_id = e.event_id)
"""

PREDICT_USER_TAG_BIAS_SQL = f"""WITH {BASE_SQL}, lam AS (SELECT 0.0::DOUBLE AS l), {_TAG_PRED_SQL}
SELECT event_id, prediction FROM pred
"""

_GRID_SQL = "lam AS (SELECT (i * 0.25)::DOUBLE AS l FROM range(0, 21) r(i))"

TUNE_TAG_LAMBDA_SQL = f"""WITH {BASE_SQL}, {_GRID_SQL}, {_TAG_PRED_SQL}
SELECT "lambda", sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM pred
WHERE rating IS NOT NULL AND prediction IS NOT NULL GROUP BY "lambda"
"""

BEST_TAG_LAMBDA_SQL = f"""WITH curve AS ({TUNE_TAG_LAMBDA_SQL})
SELECT "lambda", rmse FROM curve WHERE rmse IS NOT NULL ORDER BY round(rmse, 9), "lambda" LIMIT 1
"""

ITEM_LAMBDA_CURVE_SQL = f"""WITH {BASE_SQL}, {_GRID_SQL}
SELECT lam.l AS "lambda",
       sqrt(avg((e.rating - ((SELECT mu FROM mu) + (bi.s_i - bi.n_i * (SELECT mu FROM mu)) / (bi.n_i + lam.l))) ^ 2)) AS rmse
FROM e JOIN bi ON e.movie_id = bi.movie_id JOIN bu ON e.user_id = bu.user_id CROSS JOIN lam
WHERE e.rating IS NOT NULL GROUP BY lam.l
"""

COMPARE_MODELS_SQL = f"""WITH {BASE_SQL}, {_GRID_SQL}, {_TAG_PRED_SQL},
s AS (SELECT e.rating, bi.b_i, bi.n_i, bi.s_i, bu.b_u, (SELECT mu FROM mu) AS mu
      FROM e JOIN bi ON e.movie_id = bi.movie_id JOIN bu ON e.user_id = bu.user_id WHERE e.rating IS NOT NULL),
curve AS (SELECT "lambda", sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM pred
          WHERE rating IS NOT NULL AND prediction IS NOT NULL GROUP BY "lambda")
SELECT 'global mean' AS method, sqrt(avg((rating - mu) ^ 2)) AS rmse FROM s
UNION ALL SELECT 'item effect', sqrt(avg((rating - mu - b_i) ^ 2)) FROM s
UNION ALL SELECT 'item + user effect', sqrt(avg((rating - mu - b_i - b_u) ^ 2)) FROM s
UNION ALL SELECT 'regularized item effect', sqrt(avg((rating - mu - (s_i - n_i * mu) / (n_i + 2)) ^ 2)) FROM s
UNION ALL SELECT 'user tag effect', rmse FROM curve WHERE "lambda" = 0
UNION ALL SELECT 'regularized user tag effect', rmse FROM (
  SELECT rmse FROM curve WHERE rmse IS NOT NULL ORDER BY round(rmse, 9), "lambda" LIMIT 1)
"""

WORST_MISS_HISTORY_SQL = f"""WITH {BASE_SQL}, lam AS (SELECT 0.0::DOUBLE AS l), {_TAG_PRED_SQL},
err AS (SELECT user_id, rating - prediction AS error FROM pred WHERE rating IS NOT NULL AND prediction IS NOT NULL)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at FROM ratings r
WHERE r.user_id IN (SELECT user_id FROM err WHERE error = (SELECT max(error) FROM err))
"""

ERROR_BY_POPULARITY_SQL = f"""WITH {BASE_SQL}, {_GRID_SQL}, {_TAG_PRED_SQL},
s AS (SELECT e.event_id, e.rating, bi.b_i, bi.n_i, bi.s_i, bu.b_u, (SELECT mu FROM mu) AS mu
      FROM e JOIN bi ON e.movie_id = bi.movie_id JOIN bu ON e.user_id = bu.user_id WHERE e.rating IS NOT NULL),
best AS (SELECT "lambda" FROM ({TUNE_TAG_LAMBDA_SQL}) WHERE rmse IS NOT NULL ORDER BY round(rmse, 9), "lambda" LIMIT 1),
m AS (SELECT 'global mean' AS method, n_i, rating - mu AS error FROM s
      UNION ALL SELECT 'item effect', n_i, rating - mu - b_i FROM s
      UNION ALL SELECT 'item + user effect', n_i, rating - mu - b_i - b_u FROM s
      UNION ALL SELECT 'regularized item effect', n_i, rating - mu - (s_i - n_i * mu) / (n_i + 2) FROM s
      UNION ALL SELECT 'user tag effect', n_i, s.rating - p.prediction FROM s JOIN pred p ON p.event_id = s.event_id
                WHERE p."lambda" = 0
      UNION ALL SELECT 'regularized user tag effect', n_i, s.rating - p.prediction FROM s JOIN pred p ON p.event_id = s.event_id
                WHERE p."lambda" = (SELECT "lambda" FROM best))
SELECT method, floor(log10(n_i) + 1e-12)::INT AS band, count(*) AS n_scored, sqrt(avg(error ^ 2)) AS rmse FROM m GROUP BY ALL
"""

METHOD_DIFFERENCES_SQL = f"""WITH {BASE_SQL}, {_GRID_SQL}, {_TAG_PRED_SQL},
s AS (SELECT e.event_id, e.user_id, e.rating, bi.b_i, bi.n_i, bi.s_i, bu.b_u, (SELECT mu FROM mu) AS mu
      FROM e JOIN bi ON e.movie_id = bi.movie_id JOIN bu ON e.user_id = bu.user_id WHERE e.rating IS NOT NULL),
best AS (SELECT "lambda" FROM ({TUNE_TAG_LAMBDA_SQL}) WHERE rmse IS NOT NULL ORDER BY round(rmse, 9), "lambda" LIMIT 1),
m AS (SELECT 1 AS k, 'global mean' AS method, event_id, user_id, (rating - mu) ^ 2 AS err FROM s
      UNION ALL SELECT 2, 'item effect', event_id, user_id, (rating - mu - b_i) ^ 2 FROM s
      UNION ALL SELECT 3, 'item + user effect', event_id, user_id, (rating - mu - b_i - b_u) ^ 2 FROM s
      UNION ALL SELECT 4, 'regularized item effect', event_id, user_id, (rating - mu - (s_i - n_i * mu) / (n_i + 2)) ^ 2 FROM s
      UNION ALL SELECT 5, 'user tag effect', s.event_id, s.user_id, (s.rating - p.prediction) ^ 2 FROM s JOIN pred p USING (event_id) WHERE p."lambda" = 0
      UNION ALL SELECT 6, 'regularized user tag effect', s.event_id, s.user_id, (s.rating - p.prediction) ^ 2 FROM s JOIN pred p USING (event_id)
                WHERE p."lambda" = (SELECT "lambda" FROM best)),
diffs AS (SELECT a.method AS method_a, b.method AS method_b, a.user_id, a.err - b.err AS d FROM m a JOIN m b ON a.event_id = b.event_id AND a.k < b.k),
means AS (SELECT method_a, method_b, avg(d) AS difference, count(*) AS n FROM diffs GROUP BY ALL),
by_user AS (SELECT method_a, method_b, user_id, sum(d - difference) AS s FROM diffs JOIN means USING (method_a, method_b) GROUP BY ALL)
SELECT method_a, method_b, round(any_value(difference), 12) AS difference, round(sqrt(sum(s ^ 2)) / any_value(n), 12) AS std_error
FROM by_user JOIN means USING (method_a, method_b) GROUP BY method_a, method_b
"""

YEARLY_BACKTEST_SQL = """
WITH r AS (SELECT user_id, movie_id, rating, year(rated_at) AS y FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL),
ys AS (SELECT y AS fy, count(*) AS n_rows FROM r GROUP BY y),
t AS (SELECT ys.fy, r.* FROM r JOIN ys ON r.y < ys.fy),
mu AS (SELECT fy, avg(rating) AS mu, count(*) AS n_train FROM t GROUP BY fy),
bi AS (SELECT fy, movie_id, avg(rating - mu) AS b_i FROM t JOIN mu USING (fy) GROUP BY fy, movie_id),
bu AS (SELECT fy, user_id, avg(rating - mu - b_i) AS b_u FROM t JOIN mu USING (fy) JOIN bi USING (fy, movie_id)
       GROUP BY fy, user_id),
s AS (SELECT r.y AS fy, count(*) AS n_scored, sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse
      FROM r JOIN mu ON mu.fy = r.y JOIN bi ON bi.fy = r.y AND bi.movie_id = r.movie_id
      JOIN bu ON bu.fy = r.y AND bu.user_id = r.user_id GROUP BY r.y)
SELECT ys.fy AS "year", n_rows, coalesce(n_train, 0) AS n_train, coalesce(n_scored, 0) AS n_scored, rmse
FROM ys LEFT JOIN mu USING (fy) LEFT JOIN s USING (fy)
"""
