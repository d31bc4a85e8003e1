"""Connected components of a large undirected graph, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import saved


def _towards_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "u").select("u", "v", "least")


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns a, b) with the smallest node it can reach.

    Returns node and component. Rounds alternate two steps: every node hands its larger
    neighbours, then its smaller ones, to the least node that it knows. The number of rounds grows
    with the logarithm of the longest chain, no neighbourhood is ever gathered, and each round's
    edges are a written table.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .filter("u <> v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")))
        large = saved(_towards_least(both, least).filter("v > u")
                      .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = saved(large.groupBy("u").agg(F.min("v").alias("least")))
        edges = saved(_towards_least(large, least)
                      .select(F.explode(F.array(F.struct(F.col("u"), F.col("least").alias("v")),
                                                F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
                      .select("e.*").filter("u <> v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
