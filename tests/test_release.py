"""Text files of a release: numbered lines, and ingests that follow changes of their source."""

import os
from ratingkit.sources.refresh import quarantine, refresh_ratings
from ratingkit.sources.release import ingest_release
from tests.frames import scale_dir

LINES = "file_name string, line_no long, line string"


def write(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines[:-1]) + lines[-1] + end)


def test_refresh_parses_only_new_and_changed_files(spark, tmp_path):
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    rating = lambda k: f"{k}::{k + 1}::4::946684800"
    for name in "abc":
        write(folder, name, [rating(k) for k in range(5)])
    rows = lambda frame: sorted((r.source_file, r.line_no, r.user_id, r.ingest) for r in frame.collect())
    assert rows(refresh_ratings(spark, folder, store)) == [(n, k + 1, k, 1) for n in "abc" for k in range(5)]
    write(folder, "b", [rating(k) for k in range(7)] + ["not a rating"])  # changed
    write(folder, "d", ["header", rating(9), rating(9)])                   # added
    os.remove(os.path.join(folder, "c"))
    want = [("a", k + 1, k, 1) for k in range(5)] + [("b", k + 1, k, 2) for k in range(7)] + [("d", 2, 9, 2), ("d", 3, 9, 2)]
    assert rows(refresh_ratings(spark, folder, store)) == want
    assert sorted((r.file_name, r.line_no, r.line) for r in quarantine(spark, store).collect()) == [("b", 8, "not a rating"), ("d", 1, "header")]
    written = sorted(os.listdir(os.path.join(store, "manifests")))
    assert rows(refresh_ratings(spark, folder, store)) == want
    assert sorted(os.listdir(os.path.join(store, "manifests"))) == written  # nothing changed, nothing written
    os.makedirs(os.path.join(store, "manifests", "3"))  # as left behind by a refresh that broke off
    os.remove(os.path.join(folder, "a"))
    assert rows(refresh_ratings(spark, folder, store)) == want[5:]
    rebuilt = rows(refresh_ratings(spark, folder, str(tmp_path / "other")))
    assert [r[:3] for r in rebuilt] == [r[:3] for r in want[5:]]


def test_ingest_is_reused_until_its_source_changes(spark, tmp_path):
    movies = spark.createDataFrame([("m", 1, "1::One::A")], LINES)
    lines = [("r", k, f"{k % 5}::{k % 3}::{1 + k % 5}::946684800") for k in range(60)]

    def ingest(n, source, force=False):
        frame = spark.createDataFrame(lines[:n], LINES)
        return ingest_release(frame, movies, str(tmp_path / "out"), source=source, force=force).count()

    assert ingest(60, "x") == 60
    assert ingest(40, "x") == 60               # reused
    assert ingest(40, "y") == 40               # another source
    assert ingest(60, "y", force=True) == 60


def test_validation_report_agrees_with_the_ingest(spark):
    from ratingkit.plans.ingest import load_release, validation_report
    rows = load_release(spark, scale_dir("sf0.001"))
    report = validation_report(spark, scale_dir("sf0.001")).collect()
    for r in report:
        inside = (rows["rating"] > r.lower if r.stratum > 1 else rows["rating"] >= r.lower) & (rows["rating"] <= r.upper)
        assert rows.filter(inside).count() == r.n
        assert rows.filter(inside & (rows["split"] == "validation")).count() == r.n_validation == r.n_candidates - r.n_returned
    assert sum(r.n for r in report) == rows.count()
