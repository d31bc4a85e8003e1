"""Log-scale histograms against a direct computation."""

import math

import pytest

from ratingkit.operators.histogram import log_histogram


def brute_force(counts, base, bins=30):
    xs = [math.log(c, base) for c in counts]
    lo, hi = min(xs), max(xs)
    w = (hi - lo) / (bins - 1)
    idx = [0 if w == 0 else math.ceil(round((x - lo) / w - 0.5, 9)) for x in xs]
    top = max(idx)
    return [(b, base ** (lo + (b - 0.5) * w), base ** (lo + (b + 0.5) * w), idx.count(b)) for b in range(top + 1)]


@pytest.mark.parametrize("base", [10, 2])
def test_matches_brute_force(spark, base):
    counts = [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 1000, 1000, 4096, 7]
    df = spark.createDataFrame([(c,) for c in counts], "n long")
    got = sorted((r["bin"], r["lower"], r["upper"], r["n"]) for r in log_histogram(df, "n", base).collect())
    want = brute_force(counts, base)
    assert len(got) == 30 and sum(r[3] for r in got) == len(counts)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[3] == w[3]
        assert g[1] == pytest.approx(w[1], rel=1e-9) and g[2] == pytest.approx(w[2], rel=1e-9)


def test_equal_counts_give_one_bin(spark):
    df = spark.createDataFrame([(4,)] * 5, "n long")
    got = log_histogram(df, "n", 10).collect()
    assert [(r["bin"], r["n"]) for r in got] == [(0, 5)]
