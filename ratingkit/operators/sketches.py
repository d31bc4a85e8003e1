"""Bounded-memory estimates for tables too large to count or sort exactly."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wide import stack_rows

# log2 of the HyperLogLog register count: 2**16 registers give a relative
# standard error of about 0.4%, well inside a 2% tolerance.
DISTINCT_LG_K = 16
# Accuracy of the quantile summaries: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10000
# Counters per task of the frequent-items summary; counts are underestimated
# by at most N / (counters + 1).
FREQUENT_COUNTERS = 2000


def approx_distinct(df: DataFrame, cols: list[str], lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row of HyperLogLog estimates of distinct non-null values per column.

    Each task builds a fixed-size sketch per column and the sketches are
    merged, so no set of values is ever gathered in one place.
    """
    sketchable = {"int", "bigint", "string", "binary"}
    types = dict(df.dtypes)
    values = [F.col(c) if types[c] in sketchable else F.col(c).cast("string") for c in cols]
    return df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).cast("double").alias(c)
                    for v, c in zip(values, cols)])


def approx_quantiles(df: DataFrame, col: str, probs: list[float],
                     accuracy: int = QUANTILE_ACCURACY, exact_ends: bool = True) -> DataFrame:
    """``(p, value)`` rows of approximate quantiles from mergeable summaries.

    The least and greatest values are exact ``min`` and ``max``.
    """
    inner = [p for p in probs if not (exact_ends and p in (0.0, 1.0))]
    aggs = [F.min(col).alias("_min"), F.max(col).alias("_max")]
    if inner:
        aggs.append(F.percentile_approx(F.col(col), inner, accuracy).alias("_q"))
    row = df.filter(F.col(col).isNotNull()).agg(*aggs)
    items = []
    for p in probs:
        if exact_ends and p == 0.0:
            v = F.col("_min")
        elif exact_ends and p == 1.0:
            v = F.col("_max")
        else:
            v = F.element_at(F.col("_q"), inner.index(p) + 1)
        items.append((float(p), v.cast("double")))
    return stack_rows(row, "p", "value", items)


def _misra_gries(col: str, counters: int, spare: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[col].dropna().astype("int64").value_counts()
            counts = counts.add(batch, fill_value=0).astype("int64")
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts - cut
                ranked = counts.clip(lower=0).sort_index().sort_values(ascending=False, kind="stable")
                counts = ranked[:max(spare, int((ranked > 0).sum()))]
        yield pd.DataFrame({col: counts.index.to_numpy(dtype="int64"),
                            "n": counts.to_numpy(dtype="int64")})
    return summarize


def frequent_items(df: DataFrame, col: str, top: int,
                   counters: int = FREQUENT_COUNTERS) -> DataFrame:
    """The ``top`` most frequent values of a long column with estimated counts.

    Each task keeps a Misra-Gries summary of at most ``counters`` counters
    over its rows (Misra and Gries, 1982); summaries are merged by adding
    counters. An estimate is below the true count by at most
    ``N / (counters + 1)`` for ``N`` non-null rows, and memory per task is
    bounded whatever the number of distinct values. Where counts are so even
    that hardly any counter stays above 0, ``top`` values are kept anyway.
    """
    summaries = df.select(col).mapInPandas(_misra_gries(col, counters, top), f"{col} long, n long")
    merged = summaries.groupBy(col).agg(F.sum("n").cast("double").alias("n_est"))
    return merged.orderBy(F.col("n_est").desc(), F.col(col)).limit(top)
