"""Exact search for the highest inner products, with a k-d tree in every shard.

Vectors are dealt into shards. A shard is split at medians of its widest dimension until the leaves
are small, and each leaf keeps the tight box around its vectors. The corner of a box that suits a
query best bounds the query's score with everything inside. Leaves are visited from the highest bound
down, until the bound falls below the k-th best score so far. A first pass over one shard gives every
query such a score, which the search of the other shards begins with.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.scratch import saved

SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score long"


def leaves(vectors: np.ndarray, size: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each leaf after splits at the median of the widest dimension."""
    done, open_parts = [], [np.arange(len(vectors))]
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        part = vectors[rows]
        widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        order = np.argpartition(part[:, widest], len(rows) // 2)
        open_parts += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 floors: np.ndarray, k: int) -> pd.DataFrame:
    """Up to k rows for each query: those with the highest scores in the shard, none of them below the
    query's floor, ties to the smaller id."""
    parts = leaves(vectors)
    low, high = (np.array([f(vectors[rows], axis=0) for rows in parts]) for f in (np.min, np.max))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found = []
    for query_id, query, bound, floor in zip(query_ids, queries, bounds, floors, strict=True):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(-bound, kind="stable"):
            if bound[leaf] < floor:
                break
            rows = parts[leaf]
            scores = vectors[rows] @ query
            good = (scores >= floor) & (ids[rows] != query_id)
            if good.any():
                best_ids, best = np.concatenate([best_ids, ids[rows][good]]), np.concatenate([best, scores[good]])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                if len(best) == k:
                    floor = max(floor, best[-1])
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best.astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` marks, the k other rows with the highest inner products.

    Components are scaled and rounded down to integers first, and scores are exact as long as they
    stay below 2^53. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id. Rows
    without an id, and vectors that are null, empty or hold a null or non-finite component, take no
    part. Vectors are compared with those of the same length. A query with no other row has no result.
    """
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = saved(vectors.filter(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
                   .select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                           F.xxhash64(F.monotonically_increasing_id()).alias("slot")))  # stored, so that no vector changes its shard
    rows, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = rows // SHARD_ROWS + 1, asked // QUERY_ROWS + 1
    numbered = usable.withColumn("length", F.size("vector"))
    stored = numbered.select("id", "vector", "length", F.pmod("slot", F.lit(shards)).alias("shard"))
    queries = saved(numbered.filter("asks").dropDuplicates(["id"])
                    .select("id", "vector", "length", F.pmod("slot", F.lit(blocks)).alias("block")))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return search_shard(shard["id"].to_numpy(), np.stack(shard["vector"]), block["id"].to_numpy(), np.stack(block["vector"]),
                            block["floor"].to_numpy(), k)

    def against(numbers: Column, with_floor: DataFrame) -> DataFrame:
        """Search the shards whose numbers are given for a block."""
        every_block = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
        left = stored.withColumn("block", F.explode(every_block)).filter(F.array_contains(numbers, F.col("shard")))
        right = with_floor.withColumn("shard", F.explode(numbers))
        keys = ["length", "shard", "block"]
        return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, FOUND)

    home = F.pmod("block", F.lit(shards)).cast("long")
    first = saved(against(F.array(home), queries.withColumn("floor", F.lit(float("-inf")))))
    floors = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") == k)
    bounded = (queries.join(floors, F.col("id") == F.col("query_id"), "left")
               .select("id", "vector", "length", "block", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("floor")))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != home)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (first.unionByName(against(others, bounded)).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
