"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that its predecessor kept. What a
stage returns is written as Parquet and read again for the next one, so a lost executor costs at most
the running stage. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import decontamination, jobs, packing, quality, secret_scan
from ratingkit.llm.near_duplicates import MinHash, near_duplicates
from ratingkit.llm.scratch import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.quality_scores(docs, jobs.fit_quality(spark, data_dir)).filter("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, by runs of five words: the one with the smallest id.
    Of rows that repeat both an id and its text, one stays; rows without an id all stay."""
    groups = saved(near_duplicates(docs, MinHash()))
    copies = saved(groups.filter("not kept").select(F.col("doc_id").alias("copy_id")).distinct())
    rows = docs.join(copies, docs["doc_id"] == F.col("copy_id"), "left_anti")
    repeated = groups.filter("kept and doc_id is not null").groupBy("doc_id").count().filter("count > 1").head(1)
    if not repeated:
        return rows
    return rows.filter("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(rows.filter("doc_id is null"))


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_leaks(decontamination.with_leaks(docs, jobs.table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential that looks live."""
    masked = secret_scan.without_live_secrets(docs, secret_scan.secrets(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document, in pieces, in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer("word_bpe_49k.json")))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` of a folder through all stages."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
