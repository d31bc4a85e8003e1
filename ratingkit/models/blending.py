"""Blends of several predictors, with weights learned month by month on earlier rows.

A ridge regression needs only sums of products. One aggregation takes these for every month; adding
up the months before it gives a month's past, and its own sums give the error of the blend. However
many rows are scored, a month leaves a single row of sums.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_month

SCHEMA = "month date, n_past long, n_scored long, rmse_blend double, rmse_best double"


def monthly_products(rows: DataFrame, values: list[Column], month: Column) -> dict[dt.date, np.ndarray]:
    """For each month, the sums of products of every two of the values and a leading 1, as a matrix."""
    size = len(values) + 1
    columns = rows.select(month.alias("month"), F.lit(1.0).alias("v0"), *(v.alias(f"v{k}") for k, v in enumerate(values, 1)))
    pairs = [(a, b) for a in range(size) for b in range(a, size)]
    sums = columns.groupBy("month").agg(*(F.sum(F.col(f"v{a}") * F.col(f"v{b}")).alias(f"p{a}_{b}") for a, b in pairs))
    out = {}
    for row in sums.filter("month is not null").collect():
        products = np.zeros((size, size))
        for a, b in pairs:
            products[a, b] = products[b, a] = row[f"p{a}_{b}"]
        out[row["month"]] = products
    return out


def ridge(products: np.ndarray, penalty: float) -> np.ndarray:
    """Intercept and weights that predict the last value from the others; the intercept isn't penalised."""
    n, sums = products[0, 0], products[0, 1:]
    spread = products[1:, 1:] - np.outer(sums, sums) / n
    weights = np.linalg.solve(spread[:-1, :-1] + penalty * np.eye(len(sums) - 1), spread[:-1, -1])
    return np.concatenate([[(sums[-1] - weights @ sums[:-1]) / n], weights])


def blend_by_month(rows: DataFrame, predictions: list[Column], when: str = "received_at", penalty: float = 1.0) -> DataFrame:
    """``(month, n_past, n_scored, rmse_blend, rmse_best)`` for every UTC month of ``when`` but the first.

    The blend is an intercept plus a weighted sum of the predictions, fitted by ridge regression on the
    rows of all earlier months. ``rmse_best`` is the lowest error of a single predictor in the month.
    Rows need a rating and all predictions; those without a time are left out.
    """
    # Moved near zero, where products lose no digits; errors and weights stay the same.
    centre = rows.agg(F.avg("rating")).first()[0] or 0.0
    months = monthly_products(rows, [p - centre for p in (*predictions, F.col("rating"))], utc_month(F.col(when)))
    past, out = None, []
    for month, products in sorted(months.items()):
        n = products[0, 0]
        if past is not None:
            misses = [np.concatenate([ridge(past, penalty), [-1.0]])]
            misses += [np.concatenate([[0.0], np.eye(len(predictions))[k], [-1.0]]) for k in range(len(predictions))]
            blend, *single = (float(np.sqrt(max(m @ products @ m, 0.0) / n)) for m in misses)
            out.append((month, int(past[0, 0]), int(n), blend, min(single)))
        past = products if past is None else past + products
    return rows.sparkSession.createDataFrame(out, SCHEMA)
