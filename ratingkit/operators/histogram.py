"""Histograms of counts on a logarithmic scale.

These are the numbers behind log-scale histogram plots: ``bins`` bins of
equal width in ``log_B(count)``, centred on the least and greatest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _log(base: float, col):
    if base == 10:
        return F.log10(col)
    if base == 2:
        return F.log2(col)
    return F.log(float(base), col)


def log_histogram(counts: DataFrame, count_col: str, base: float, bins: int = 30) -> DataFrame:
    """``(bin, lower, upper, n)`` for the positive counts in ``count_col``.

    With ``x = log_B(count)``, ``lo`` and ``hi`` its least and greatest value
    and ``w = (hi - lo) / (bins - 1)``, a count falls in
    ``ceil(round((x - lo) / w - 0.5, 9))``: bins are right-closed and
    centred on ``lo + bin * w``; when ``w = 0`` all counts share bin 0.
    Empty bins are included with ``n = 0``.

    The counts are first reduced to one row per distinct count value, a
    table no larger than the square root of twice the number of rows they
    count; the bounds come from a window over that small table, so the
    input is read once and nothing is collected.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_value = (counts.select(F.col(count_col).cast("double").alias("c"))
                .groupBy("c").agg(F.count(F.lit(1)).alias("k"))
                .withColumn("x", _log(base, F.col("c")))
                .withColumn("lo", F.min("x").over(everything))
                .withColumn("w", (F.max("x").over(everything) - F.col("lo")) / F.lit(float(bins - 1))))
    bin_expr = F.when(F.col("w") == 0, F.lit(0)).otherwise(
        F.ceil(F.round((F.col("x") - F.col("lo")) / F.col("w") - F.lit(0.5), 9)))
    filled = (by_value.select(bin_expr.cast("int").alias("bin"), "k", "lo", "w")
              .groupBy("bin").agg(F.sum("k").alias("n"), F.first("lo").alias("lo"), F.first("w").alias("w")))
    all_bins = filled.agg(F.max("bin").alias("_top"), F.first("lo").alias("lo"), F.first("w").alias("w")).select(
        F.explode(F.sequence(F.lit(0), F.col("_top"))).alias("bin"), "lo", "w")
    b = F.col("bin").cast("double")
    exponent_lo = F.col("lo") + (b - 0.5) * F.col("w")
    exponent_hi = F.col("lo") + (b + 0.5) * F.col("w")
    return (all_bins.join(filled.select("bin", "n"), "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    F.pow(F.lit(float(base)), exponent_lo).alias("lower"),
                    F.pow(F.lit(float(base)), exponent_hi).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
