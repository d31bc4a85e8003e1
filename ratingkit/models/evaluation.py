"""RMSE, model comparison and penalty curves.

Scoring all penalties of a grid needs only the sums and counts each model
already computes: test rows are joined to them once, and every row then
yields one squared error per penalty inside a single aggregation. Neither
the training nor the test data is multiplied by the grid.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sampling import bootstrap_sets
from ..operators.wide import stack_rows
from ..scratch import saved
from .bias import TagModel, fit_tag_model, predictions, with_effects, with_tag_inputs

# Penalties searched for the shrunken item and tag terms: 0 to 5 by 0.25.
LAMBDA_GRID = [i * 0.25 for i in range(21)]

# Method names of the results table.
GLOBAL_MEAN = "global mean"
ITEM_EFFECT = "item effect"
ITEM_USER_EFFECT = "item + user effect"
REGULARIZED_ITEM_EFFECT = "regularized item effect"
USER_TAG_EFFECT = "user tag effect"
REGULARIZED_USER_TAG_EFFECT = "regularized user tag effect"
FACTORIZATION = "factorization"


def squared_error(pred: Column) -> Column:
    return F.pow(F.col("rating") - pred, 2)


def rmse_of(pred: Column) -> Column:
    """RMSE aggregate; null if any prediction is null, since ``avg`` would skip it."""
    err = squared_error(pred)
    return F.when(F.count_if(pred.isNull()) > 0, F.lit(None).cast("double")).otherwise(F.sqrt(F.avg(err)))


def scoreable(test: DataFrame, model: TagModel) -> DataFrame:
    """Test rows with a rating whose user and movie both have training rows,
    joined to everything the predictors need."""
    rows = with_tag_inputs(test.filter(F.col("rating").isNotNull()), model)
    return rows.filter(F.col("b_i").isNotNull() & F.col("b_u").isNotNull())


def best_of_curve(curve: DataFrame) -> DataFrame:
    """The grid row with the lowest RMSE (rounded to 9 decimals); the smallest
    penalty wins ties and null scores are skipped."""
    return (curve.filter(F.col("rmse").isNotNull())
            .orderBy(F.round("rmse", 9), F.col("lambda")).limit(1)
            .select("lambda", "rmse"))


def _curve_from_row(row: DataFrame, grid: list[float], prefix: str) -> DataFrame:
    return stack_rows(row, "lambda", "rmse", [(float(l), F.col(f"{prefix}{i}")) for i, l in enumerate(grid)])


def tag_lambda_curve(rows: DataFrame, grid: list[float] = LAMBDA_GRID) -> DataFrame:
    """``(lambda, rmse)`` of the user tag model for each penalty, in one pass."""
    row = rows.agg(*[F.sqrt(F.avg(squared_error(predictions(rows, "user_tag", l)))).alias(f"_t{i}")
                     for i, l in enumerate(grid)])
    return _curve_from_row(row, grid, "_t")


def item_lambda_curve(rows: DataFrame, grid: list[float] = LAMBDA_GRID) -> DataFrame:
    """``(lambda, rmse)`` of the shrunken item model for each penalty, in one pass."""
    row = rows.agg(*[F.sqrt(F.avg(squared_error(predictions(rows, "regularized_item", l)))).alias(f"_r{i}")
                     for i, l in enumerate(grid)])
    return _curve_from_row(row, grid, "_r")


def compare_models(train: DataFrame, movies: DataFrame, test: DataFrame,
                   item_lambda: float = 2.0, grid: list[float] = LAMBDA_GRID) -> DataFrame:
    """``(method, rmse)`` of the six baseline and tag predictors on the test rows."""
    return model_scores(scoreable(test, fit_tag_model(train, movies)), item_lambda, grid)


def model_scores(rows: DataFrame, item_lambda: float = 2.0, grid: list[float] = LAMBDA_GRID) -> DataFrame:
    """``(method, rmse)`` of the six predictors on rows from ``scoreable``.

    All six scores and the whole tag-penalty curve come from one
    aggregation over the scored rows; the regularized tag model takes the
    curve's best penalty.
    """
    row = rows.agg(
        F.sqrt(F.avg(squared_error(predictions(rows, "global_mean")))).alias("_gm"),
        F.sqrt(F.avg(squared_error(predictions(rows, "item")))).alias("_it"),
        F.sqrt(F.avg(squared_error(predictions(rows, "item_user")))).alias("_iu"),
        F.sqrt(F.avg(squared_error(predictions(rows, "regularized_item", item_lambda)))).alias("_ri"),
        *[F.sqrt(F.avg(squared_error(predictions(rows, "user_tag", l)))).alias(f"_t{i}")
          for i, l in enumerate(grid)])
    points = F.filter(F.array(*[F.struct(F.round(F.col(f"_t{i}"), 9).alias("r9"), F.lit(float(l)).alias("lam"),
                                         F.col(f"_t{i}").alias("rmse")) for i, l in enumerate(grid)]),
                      lambda s: s["rmse"].isNotNull())
    best = F.element_at(F.sort_array(points), 1)["rmse"]
    zero = grid.index(0.0) if 0.0 in grid else None
    tag0 = F.col(f"_t{zero}") if zero is not None else F.sqrt(F.avg(F.lit(None)))
    return stack_rows(row, "method", "rmse", [
        (GLOBAL_MEAN, F.col("_gm")), (ITEM_EFFECT, F.col("_it")), (ITEM_USER_EFFECT, F.col("_iu")),
        (REGULARIZED_ITEM_EFFECT, F.col("_ri")), (USER_TAG_EFFECT, tag0),
        (REGULARIZED_USER_TAG_EFFECT, best)])


def scored_methods(train: DataFrame, movies: DataFrame, test: DataFrame, item_lambda: float = 2.0,
                   grid: list[float] = LAMBDA_GRID) -> tuple[DataFrame, dict[str, Column]]:
    """The test rows that ``compare_models`` scores, and a prediction column for each of its six predictors."""
    rows = saved(scoreable(test, fit_tag_model(train, movies)))
    best = best_of_curve(tag_lambda_curve(rows, grid)).first()
    return rows, {
        GLOBAL_MEAN: predictions(rows, "global_mean"), ITEM_EFFECT: predictions(rows, "item"),
        ITEM_USER_EFFECT: predictions(rows, "item_user"),
        REGULARIZED_ITEM_EFFECT: predictions(rows, "regularized_item", item_lambda),
        USER_TAG_EFFECT: predictions(rows, "user_tag", 0.0),
        REGULARIZED_USER_TAG_EFFECT: predictions(rows, "user_tag", best["lambda"] if best else 0.0)}


def method_predictions(train: DataFrame, movies: DataFrame, test: DataFrame,
                       item_lambda: float = 2.0, grid: list[float] = LAMBDA_GRID) -> DataFrame:
    """What each of the six predictors of ``compare_models`` says of every test row that it scores.

    Returns method, event_id, rating, prediction and n_i, the training rows of the event's movie.
    """
    rows, methods = scored_methods(train, movies, test, item_lambda, grid)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("method"), p.alias("prediction")) for name, p in methods.items()]))
    return (rows.select("event_id", "rating", "n_i", each.alias("m"))
            .select("m.method", "event_id", "rating", "m.prediction", "n_i"))


def method_differences(rows: DataFrame, methods: dict[str, Column]) -> DataFrame:
    """``(method_a, method_b, difference, std_error)`` for every two predictors of ``scored_methods``.

    ``difference`` is the mean squared error of the first less that of the second. Its standard error
    allows for errors of one user going together: they are added up by user first. Both are rounded to 12
    decimals, and null without scored rows.
    """
    pairs = list(combinations(range(len(methods)), 2))
    errors = rows.select("user_id", *(squared_error(p).alias(f"e{k}") for k, p in enumerate(methods.values())))
    users = saved(errors.groupBy("user_id").agg(F.count("*").alias("n"), *(F.sum(F.col(f"e{a}") - F.col(f"e{b}")).alias(f"d{a}{b}") for a, b in pairs)))
    sums = users.agg(F.sum("n").alias("n"), *(F.sum(f"d{a}{b}").alias(f"d{a}{b}") for a, b in pairs)).first()
    n = sums["n"]
    means = {(a, b): sums[f"d{a}{b}"] / n if n else None for a, b in pairs}
    spread = users.agg(*(F.sqrt(F.sum(F.pow(F.col(f"d{a}{b}") - F.lit(mean).cast("double") * F.col("n"), 2))).alias(f"s{a}{b}") for (a, b), mean in means.items()))
    names = list(methods)
    return spread.select(F.inline(F.array(*(
        F.struct(F.lit(names[a]).alias("method_a"), F.lit(names[b]).alias("method_b"), F.round(F.lit(mean).cast("double"), 12).alias("difference"),
                 F.round(F.col(f"s{a}{b}") / F.lit(n).cast("double"), 12).alias("std_error")) for (a, b), mean in means.items()))))


def error_by_popularity(predicted: DataFrame) -> DataFrame:
    """``(method, band, n_scored, rmse)`` of rows from ``method_predictions``; band b holds the movies
    with 10^b to 10^(b+1) - 1 training rows."""
    band = F.length(F.col("n_i").cast("string")) - 1
    return (predicted.groupBy("method", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(squared_error(F.col("prediction")))).alias("rmse")))


def tune_tag_lambda(train: DataFrame, movies: DataFrame, test: DataFrame,
                    grid: list[float] = LAMBDA_GRID) -> DataFrame:
    return tag_lambda_curve(scoreable(test, fit_tag_model(train, movies)), grid)


def bootstrap_item_lambda_curve(train: DataFrame, n: int = 10, seed: int = 1,
                                fraction: float = 0.1, grid: list[float] = LAMBDA_GRID) -> DataFrame:
    """``(lambda, rmse)``: mean over ``n`` bootstrap replicates of the shrunken
    item model's RMSE, fitted on each replicate's train and scored on its test.

    Everything reduces to sums per ``(replicate, movie)``: weights ``W`` and
    weighted rating sums ``S`` of train rows, and ``T0, T1, T2`` (weights,
    weighted ratings and weighted squared ratings) of test rows, since a
    movie's squared errors at prediction ``q`` add up to
    ``T2 - 2 q T1 + q^2 T0``. The grid is applied to those sums only.
    """
    sets = bootstrap_sets(train, n, seed, fraction, fraction)
    w = F.col("weight").cast("double")
    tr = sets.filter(F.col("role") == "train")
    te = sets.filter(F.col("role") == "test")
    mus = tr.groupBy("replicate").agg((F.sum(w * F.col("rating")) / F.sum(w)).alias("mu"))
    items = tr.groupBy("replicate", "movie_id").agg(F.sum(w).alias("W"), F.sum(w * F.col("rating")).alias("S"))
    tests = te.groupBy("replicate", "movie_id").agg(
        F.sum(w).alias("T0"), F.sum(w * F.col("rating")).alias("T1"),
        F.sum(w * F.col("rating") * F.col("rating")).alias("T2"))
    # One row per replicate: bounded by the number of replicates.
    joined = tests.join(items, ["replicate", "movie_id"]).join(F.broadcast(mus), "replicate")
    sse = []
    for i, l in enumerate(grid):
        q = F.col("mu") + (F.col("S") - F.col("W") * F.col("mu")) / (F.col("W") + F.lit(float(l)))
        sse.append(F.sum(F.col("T2") - 2 * q * F.col("T1") + q * q * F.col("T0")).alias(f"_s{i}"))
    per_rep = joined.groupBy("replicate").agg(F.sum("T0").alias("_w"), *sse)
    row = per_rep.agg(*[F.avg(F.sqrt(F.greatest(F.col(f"_s{i}"), F.lit(0.0)) / F.col("_w"))).alias(f"_m{i}")
                        for i in range(len(grid))])
    return _curve_from_row(row, grid, "_m")


def rmse_table(df: DataFrame, pred_col: str = "prediction") -> DataFrame:
    """One row, ``rmse``, over the rows of ``df`` (null if a prediction is null)."""
    return df.agg(rmse_of(F.col(pred_col)).alias("rmse"))


__all__ = ["LAMBDA_GRID", "compare_models", "tag_lambda_curve", "item_lambda_curve",
           "best_of_curve", "bootstrap_item_lambda_curve", "scoreable", "with_effects",
           "model_scores", "rmse_table", "tune_tag_lambda", "rmse_of", "method_predictions", "error_by_popularity", "scored_methods",
           "method_differences"]
