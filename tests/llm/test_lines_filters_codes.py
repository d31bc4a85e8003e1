"""Shared lines, filter audit and vector codes against plain versions."""

import hashlib
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.llm import jobs
from ratingkit.llm.filter_audit import filter_audit
from ratingkit.llm.shared_lines import keep_bitmaps, without_shared_lines
from ratingkit.llm.vector_codes import Codebooks, squared_distances, vector_codes, with_label_errors
from tests.frames import assert_same_rows, scale_dir

WHITE = " \t\n\x0b\f\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VECTORS = "vec_id long, embedding array<float>, label int"


def text_tables(scale):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{scale_dir(scale)}/{name}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["drop_shared_lines", "audit_filters"])
def test_job_matches_sql(spark, name, scale):
    assert_same_rows(getattr(jobs, name)(spark, scale_dir(scale)), text_tables(scale), getattr(jobs, f"{name.upper()}_SQL"))


def lines_left(docs, least=3, length=20):
    """What remains of each (id, text), by looking at all lines of all documents."""
    key = lambda line: line.strip(WHITE).translate(UPPER)
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= length:
                holders.setdefault(key(line), set()).add(i)
    goes = lambda i, line: i is not None and len(holders.get(key(line), ())) >= least and i != max(holders[key(line)])
    return sorted((i is None, i or 0, "\n".join(x for x in (t or "").split("\n") if not goes(i, x)), len((t or "").split("\n")),
                   sum(goes(i, x) for x in (t or "").split("\n"))) for i, t in docs)


def test_shared_lines_match_a_plain_search(spark):
    draw = random.Random(5)
    pool = [f"This line number {k} is long enough" for k in range(30)] + ["ÉTÉ " * 6, "été " * 6, "short", "", "  ", "x" * 19, "x" * 20]
    vary = lambda line: draw.choice([line, line.upper() if line.isascii() else line, f"  {line}\t\r"])
    docs = [(i, "\n".join(vary(draw.choice(pool)) for _ in range(draw.randint(1, 40)))) for i in range(60)]
    docs += [(i, "This line is in most documents\n" * 3 + f"and this one in a single one, {i}") for i in range(60, 400)]
    docs += [(500, None), (501, ""), (502, "\n\n"), (None, pool[0]), (None, None), (3, docs[3][1]), (4, "another text\n" + pool[1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("line", F.lit("a clashing name")).repartition(5)
    got = without_shared_lines(frame).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in got) == lines_left(docs)
    assert without_shared_lines(frame.limit(0)).count() == 0


def test_bitmaps_list_runs_of_kept_and_dropped_lines(spark):
    shared = ["the first line that all share", "the second line that all share"]
    texts = [[*shared, "own"], ["own", shared[0], "own", *shared], shared]
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: list(r.keep) for r in keep_bitmaps(rows).collect()} == {0: [0, 2], 1: [1, 1, 1, 2]}


def test_range_partitioning_serves_the_search_of_lines(spark):
    rows = spark.createDataFrame([(i, "a line that is long enough") for i in range(9)], "doc_id long, text string")
    plan = keep_bitmaps(rows)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(line_hash" in plan and "hashpartitioning(line_hash" not in plan
    assert not any(python in plan for python in ("ArrowEvalPython", "MapInArrow", "MapInPandas", "BatchEvalPython"))


def test_filter_audit_of_odd_rows(spark):
    words = " ".join(f"w{k}" for k in range(120))
    docs = [(1, words, "en"), (2, words, "en"), (3, words, None), (None, words, "en"), (2, words, "en"), (4, None, "en"), (5, "", ""),
            (6, "A#" * 200, "en")]
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (2, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("failed", F.lit("a clashing name"))
    rows = {(r.part, r.filter_order, r.step): r for r in filter_audit(frame, labels).collect()}
    assert len(rows) == 2 * 600
    last = rows["en", "ABCDE", 5]  # both rows of id 2 repeat id 1
    assert (last.kept, last.removed, last.redundant, last.unique_fails, last.good_lost, last.toxic_lost) == (2, 2, 0, 2, 2, 2)
    assert rows["", "EABCD", 1].removed == 2  # the texts of 3 and 5 occur before
    assert filter_audit(frame.limit(0), labels).count() == 0


def plain_codes(vectors, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    points = np.floor(np.array(vectors, np.float32).astype(np.float64) * 1024).astype(np.int64)
    parts = np.split(points, 4, axis=1)
    books, codes = [p[:256].copy() for p in parts], None
    for step in range(rounds + 1):
        far = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]
        codes = [d.argmin(axis=1) for d in far]
        if step < rounds:
            for p, b, c in zip(parts, books, codes):
                for entry in np.unique(c):
                    b[entry] = p[c == entry].sum(axis=0) // (c == entry).sum()
    errors = sum(d.min(axis=1) for d in far)
    return ["".join(f"{c[k]:02x}" for c in codes) for k in range(len(points))], errors.tolist(), books


def test_vector_codes_match_plain_rounds(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 0.2, (40, 8))
    vectors = (centres[draw.integers(0, 40, 1500)] + draw.normal(0, 0.05, (1500, 8))).astype(np.float32)
    vectors[700:760] = vectors[3]  # copies and ties
    vectors[5] = vectors[4]
    rows = [(k, v.tolist(), None if k % 7 == 0 else k % 3) for k, v in enumerate(vectors)]
    odd = [(-3, None, 1), (-2, [0.5] * 7 + [None], 1), (-1, [0.5] * 7 + [float("nan")], 1), (9999, [float("inf")] * 8, 1)]
    frame = spark.createDataFrame(rows + odd, VECTORS).withColumn("id", F.lit("a clashing name")).repartition(6)
    codes, errors, books = plain_codes(vectors)
    got = {r.vec_id: r for r in with_label_errors(*vector_codes(frame)).collect()}
    assert [got[k].code for k in range(1500)] == codes and [got[k].error for k in range(1500)] == errors and len(got) == 1500
    by_label = {}
    for (_, _, label), error in zip(rows, errors):
        by_label[label] = by_label.get(label, 0) + error
    assert all(got[k].label_error == by_label[label] for k, _, label in rows)
    assert got[0].codebooks_sha256 == hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    few = vector_codes(frame.filter("vec_id between 0 and 2"))[0].collect()
    assert sorted(r.code for r in few) == ["00000000", "01010101", "02020202"]
    assert with_label_errors(*vector_codes(frame.limit(0))).count() == 0
    with pytest.raises(ValueError):
        vector_codes(spark.createDataFrame([(1, [0.5] * 8, 1), (2, [0.5] * 4, 1)], VECTORS))


def test_bounds_save_comparisons_and_change_no_code():
    draw = np.random.default_rng(4)
    points = np.concatenate([draw.normal(c, 8, (300, 4)) for c in range(0, 4000, 200)]).astype(np.int64)
    draw.shuffle(points)
    books = Codebooks([points[None, :64].copy()])
    codes, seconds, stamps = np.zeros(len(points), np.int32), np.zeros(len(points)), np.full(len(points), -1, np.int32)
    compared = []
    for _ in range(6):
        compared.append(books.assign(0, points, codes, seconds, stamps))
        assert (codes == squared_distances(points, books.history[-1][0]).argmin(axis=1)).all()
        entries = books.history[-1].copy()
        for entry in np.unique(codes):
            entries[0, entry] = points[codes == entry].sum(axis=0) // (codes == entry).sum()
        books.history.append(entries)
    assert compared[0] == len(points) and max(compared[3:]) < len(points) / 2


def test_distances_of_large_components_are_exact():
    points = np.array([[2 ** 27, -2 ** 27 + 1], [5, 2 ** 20]])
    assert squared_distances(points, points[1:])[:, 0].tolist() == [(2 ** 27 - 5) ** 2 + (2 ** 27 - 1 + 2 ** 20) ** 2, 0]
