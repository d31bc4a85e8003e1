"""Top-k with ties and dense global positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, by: str, k: int, rank_col: str | None = None) -> DataFrame:
    """Rows whose rank by ``by``, descending, is at most ``k``; ties share a rank.

    ``rank() <= k`` over an unpartitioned window lets Spark insert a
    per-partition group limit before the single-partition exchange, so only
    about ``k`` rows per partition (plus ties) move, whatever the input size.
    """
    ranked = df.withColumn("_rank", F.rank().over(Window.orderBy(F.col(by).desc())))
    out = ranked.filter(F.col("_rank") <= k)
    if rank_col:
        return out.withColumnRenamed("_rank", rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    return out.drop("_rank")
