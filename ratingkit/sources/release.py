"""Ingest of a raw text release into development and validation tables.

The job validates both text sources, quarantines bad lines, attaches the
catalogue, draws a stratified validation holdout and writes the results
under one folder. A finished ingest leaves a manifest; running again reuses
the written tables unless the source has changed or a rebuild is forced.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sampling import holdout_split
from ..session import path_exists
from .text import classify_rating_lines, parse_catalog_lines

RELEASE_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "title", "genres", "split"]
DEVELOPMENT = "development"
VALIDATION = "validation"


def release_paths(out_dir: str) -> dict[str, str]:
    return {
        "ratings": f"{out_dir}/ratings",
        "development": f"{out_dir}/ratings/split={DEVELOPMENT}",
        "validation": f"{out_dir}/ratings/split={VALIDATION}",
        "bad_ratings": f"{out_dir}/quarantine/rating_lines",
        "bad_catalogue": f"{out_dir}/quarantine/catalogue_lines",
        "repeated_ids": f"{out_dir}/catalogue_repeated_ids",
        "catalogue": f"{out_dir}/catalogue",
        "lines": f"{out_dir}/rating_lines",
        "manifest": f"{out_dir}/_manifest",
    }


def read_release(spark, out_dir: str) -> DataFrame:
    """The written development and validation rows, with their ``split``."""
    df = spark.read.parquet(release_paths(out_dir)["ratings"])
    return df.select(*RELEASE_COLUMNS)


def write_manifest(spark, out_dir: str, manifest: dict) -> None:
    """Replace the note that says what an ingest wrote and whether it finished."""
    (spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1)
     .write.mode("overwrite").text(release_paths(out_dir)["manifest"]))


def finished(spark, out_dir: str, wanted: dict) -> bool:
    """Whether an ingest with the wanted source and settings has finished in a folder."""
    path = release_paths(out_dir)["manifest"]
    if not path_exists(spark, path):
        return False
    note = spark.read.text(path).first()
    return bool(note) and (wanted | {"finished": True}).items() <= json.loads(note[0]).items()


def ingest_release(rating_lines: DataFrame, movie_lines: DataFrame, out_dir: str,
                   p: float = 0.1, seed: int = 1, source: str = "", force: bool = False) -> DataFrame:
    """Run (or reuse) the ingest and return development and validation rows.

    ``source`` names the state of the source files. A finished ingest is reused only if it had the same
    source, fraction and seed, and never if ``force`` is set.

    Candidates are a stratified ``p`` of the valid ratings, drawn by a hash
    of each line's ``(file_name, line_no)``; a candidate is a validation
    row when its user and movie both occur among the other rows, otherwise
    it returns to development.
    """
    spark = rating_lines.sparkSession
    paths = release_paths(out_dir)
    wanted = {"source": source, "fraction": p, "seed": seed}
    if not force and finished(spark, out_dir, wanted):
        return read_release(spark, out_dir)
    # A rebuild that breaks off is then not taken for a finished ingest.
    write_manifest(spark, out_dir, {"finished": False})

    catalogue, bad_catalogue, repeated = parse_catalog_lines(movie_lines)
    catalogue.write.mode("overwrite").parquet(paths["catalogue"])
    bad_catalogue.write.mode("overwrite").parquet(paths["bad_catalogue"])
    repeated.write.mode("overwrite").parquet(paths["repeated_ids"])

    # Rating lines are parsed once and written split by validity; the valid
    # part feeds the several passes of the stratified draw as plain Parquet,
    # the rest is the quarantine.
    (classify_rating_lines(rating_lines).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("valid").parquet(paths["lines"]))
    lines = spark.read.parquet(paths["lines"]).withColumn("valid", F.col("valid").cast("boolean"))
    lines.filter("not valid").select("file_name", "line_no", "line", "reason").write.mode("overwrite").parquet(paths["bad_ratings"])
    ratings = lines.filter("valid").select("file_name", "line_no", "user_id", "movie_id", "rating", "rated_at")
    cat = spark.read.parquet(paths["catalogue"])
    # The draw passes over the ratings several times, so the catalogue is joined after it.
    split = holdout_split(ratings, p, seed, key_cols=["file_name", "line_no"],
                          test_label=VALIDATION, train_label=DEVELOPMENT).join(cat, "movie_id", "left")
    (split.select(*RELEASE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("split").parquet(paths["ratings"]))

    written = spark.read.parquet(paths["ratings"])
    counts = {r["split"]: r["n"] for r in written.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    manifest = {"finished": True, **wanted, "rows": counts,
                "bad_rating_lines": spark.read.parquet(paths["bad_ratings"]).count(),
                "bad_catalogue_lines": spark.read.parquet(paths["bad_catalogue"]).count()}
    write_manifest(spark, out_dir, manifest)
    return read_release(spark, out_dir)
