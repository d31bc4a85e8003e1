"""Jobs over a folder of Parquet tables: documents, labels, benchmark, pages and embeddings.

Each job takes (spark, data_dir) and returns a digest of what its operator finds. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import (decontamination, filter_audit, near_duplicates, packing, page_text, personal_data, quality, secret_scan,
                           shared_lines, token_counts, vector_codes, vector_search)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by checked kind, their digest, and all spans."""
    return personal_data.summary(personal_data.personal_data(table(spark, data_dir, "documents")))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, their digest, all spans, and how many look live."""
    return secret_scan.summary(secret_scan.secrets(table(spark, data_dir, "documents")))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(table(spark, data_dir, "pages"), page_text.fit_extractor(spark))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json")))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def held_out(doc_id: Column) -> Column:
    """Marks a fixed fifth of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality(spark: SparkSession, data_dir: str) -> quality.NeighbourVote:
    """The quality classifier, fitted on labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return quality.fit_quality(table(spark, data_dir, "documents"), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return quality.quality_scores(docs, fit_quality(spark, data_dir)).drop("text")


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in a document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.leaked_passages(decontamination.with_leaks(docs, table(spark, data_dir, "benchmark")))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by pairs of words."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), near_duplicates.MinHash(width=2))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_inner_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, how many of them three or more documents share, and a digest of the rest."""
    left = shared_lines.without_shared_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DROP_SHARED_LINES_SQL = """
WITH d AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
l AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS i FROM d),
k AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
s AS (SELECT key, max(doc_id) AS keeper FROM k WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
m AS (SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped FROM k LEFT JOIN s ON k.key = s.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, by language."""
    return filter_audit.filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


AUDIT_FILTERS_SQL = """
WITH d AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
w AS (SELECT *, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words,
             length(regexp_replace(text, '[^A-Z]', '', 'g')) AS capitals, min(doc_id) OVER (PARTITION BY text) AS first FROM d),
f AS (SELECT w.part, map {'A': len(words) < 100, 'B': 100 * len(list_distinct(words)) < 80 * len(words),
                          'C': 100 * capitals > 10 * length(text), 'D': regexp_matches(text, '[#$%&*|]'), 'E': first < w.doc_id} AS fails,
             coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
      FROM w LEFT JOIN labels l ON l.doc_id = w.doc_id),
x AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM x a, x b, x c, x d, x e
      WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
c AS (SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM f GROUP BY part, fails),
s AS (SELECT c.*, filter_order, step, filter_order[step] AS letter, fails[filter_order[step]] AS failed,
             len(list_filter(string_split(filter_order[:step - 1], ''), lambda y: y <> '' AND fails[y])) > 0 AS gone,
             len(list_filter(map_values(fails), lambda v: v)) AS n_failed
      FROM c, o, range(1, 6) r(step)),
t AS (SELECT part, filter_order, step, letter,
             coalesce(sum(n) FILTER (NOT failed AND NOT gone), 0) AS kept, coalesce(sum(n) FILTER (failed AND NOT gone), 0) AS removed,
             coalesce(sum(n) FILTER (failed AND gone), 0) AS redundant, coalesce(sum(n) FILTER (failed AND n_failed = 1), 0) AS unique_fails,
             coalesce(sum(good) FILTER (failed AND NOT gone), 0) AS good_lost, coalesce(sum(toxic) FILTER (failed AND NOT gone), 0) AS toxic_lost
      FROM s GROUP BY part, filter_order, step, letter)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter) AS shapley FROM t
"""


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every vector, with its error and that of its label."""
    return vector_codes.with_label_errors(*vector_codes.vector_codes(table(spark, data_dir, "embeddings")))
