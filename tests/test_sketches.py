"""Bounded-memory estimates against exact answers."""

import pytest
from pyspark.sql import functions as F

from ratingkit.operators import sketches


def test_frequent_items_error_bound(spark):
    # Made-up skewed ids: id 7 holds a third of the rows.
    rows = [(7,)] * 3000 + [(i % 500,) for i in range(6000)]
    df = spark.createDataFrame(rows, "movie_id long").repartition(6)
    exact = {r["movie_id"]: r["n"] for r in df.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = sketches.frequent_items(df, "movie_id", 10, counters=50).collect()
    n = len(rows)
    assert got[0]["movie_id"] == 7
    for r in got:
        assert exact[r["movie_id"]] - n / 51 <= r["n_est"] <= exact[r["movie_id"]]


def test_quantiles_and_distinct(spark):
    df = spark.createDataFrame([(float(i % 100), i) for i in range(10000)], "v double, k long")
    q = {r["p"]: r["value"] for r in sketches.approx_quantiles(df, "v", [0.0, 0.5, 1.0]).collect()}
    assert q[0.0] == 0.0 and q[1.0] == 99.0 and abs(q[0.5] - 49.5) <= 1.5
    d = sketches.approx_distinct(df, ["v", "k"]).collect()[0]
    assert d["v"] == pytest.approx(100, rel=0.02) and d["k"] == pytest.approx(10000, rel=0.02)
