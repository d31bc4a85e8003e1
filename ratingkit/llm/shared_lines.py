"""Lines that several documents share, dropped from all of them but one, with SQL functions only.

A line is known by a hash of its trimmed, lower-cased text, so no text moves during the search. The
hashes are dealt to tasks by range and sorted by document and position, last document first. Each task
then streams over its hashes: the first document it meets of a hash keeps its lines, and the others
lose theirs. What a document keeps is returned as a bitmap in run-length form.

A few lines may stand in a large share of all documents. A sketch finds those that make up over a
thousandth of all lines. They are counted where they are instead, so that no task gets all copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.scratch import saved

WHITE_SPACE = " \t\n\x0b\f\r"
LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Lines above one part in FREQUENT of all are counted in place; the sketch tracks ten times as many.
FREQUENT = 1000
ROW = ["doc_id", "text_hash"]


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer white space and with A to Z in lower case."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(F.translate(key, *LETTERS))


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _frequent(lines: DataFrame) -> list[int]:
    """Hashes of the lines that make up over a thousandth of all lines, at most a thousand."""
    found = lines.agg(F.expr(f"approx_top_k(line_hash, {FREQUENT}, {10 * FREQUENT})").alias("top"), F.count("*").alias("n")).first()
    return [item["item"] for item in found["top"] or [] if item["count"] * FREQUENT > found["n"]]


def _runs(dropped: DataFrame) -> DataFrame:
    """Per document, lengths of the runs of kept and dropped lines in turn, kept ones first, and the
    number of dropped lines."""
    in_order = Window.partitionBy(*ROW).orderBy("line_no")
    runs = (dropped.withColumn("run", F.col("line_no") - F.dense_rank().over(in_order))  # repeated rows share a rank
            .groupBy(*ROW, "run").agg(F.min("line_no").alias("start"), (F.max("line_no") + 1).alias("end")))
    before = F.coalesce(F.lag("end").over(Window.partitionBy(*ROW).orderBy("start")), F.lit(0))
    pairs = (runs.select(*ROW, "start", (F.col("start") - before).alias("kept"), (F.col("end") - F.col("start")).alias("dropped"))
             .groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("start", "kept", "dropped"))).alias("pairs"), F.sum("dropped").alias("n_dropped")))
    return pairs.select(*ROW, F.flatten(F.transform("pairs", lambda p: F.array(p["kept"], p["dropped"]))).alias("keep"), "n_dropped")


def keep_bitmaps(docs: DataFrame, least_documents: int = 3, least_length: int = 20, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """A row for each document that loses lines: doc_id, text_hash (``xxhash64`` of the text), keep and
    n_dropped.

    Lines whose keys have ``least_length`` code points and stand in ``least_documents`` documents are
    dropped, except in the document with the largest id. ``keep`` is a bitmap of the document's lines in
    run-length form: how many are kept, how many dropped, kept, and so on; lines after the last run are
    kept. Documents without an id are not counted and keep all lines. Rows that share an id count as one
    document. An empty table gives an empty result.
    """
    line = _rows(docs, id_column, text_column).filter("doc_id is not null").select(*ROW, F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
    key = line.select(*ROW, "line_no", line_key(F.col("line")).alias("key")).filter(F.length("key") >= least_length)
    # Two hashes tell lines apart in corpora where 64 bits would let some collide.
    lines = saved(key.select(*ROW, "line_no", F.xxhash64("key").alias("line_hash"), F.hash("key").alias("check")))
    frequent = F.col("line_hash").isin(_frequent(lines))

    same = Window.partitionBy("line_hash", "check")
    streamed = (lines.filter(~frequent).repartitionByRange("line_hash")
                .sortWithinPartitions("line_hash", "check", F.desc("doc_id"), "line_no")
                .withColumn("place", F.dense_rank().over(same.orderBy(F.desc("doc_id"))))
                .withColumn("n", F.max("place").over(same))
                .filter((F.col("n") >= least_documents) & (F.col("place") > 1)))
    holders = saved(lines.filter(frequent).groupBy("line_hash", "check").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
                    .filter(F.col("n") >= least_documents))  # at most a thousand hashes
    counted = lines.filter(frequent).join(F.broadcast(holders), ["line_hash", "check"]).filter("doc_id <> keeper")
    return _runs(streamed.select(*ROW, "line_no").unionByName(counted.select(*ROW, "line_no")))


def without_shared_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text without the lines that ``keep_bitmaps`` drops, n_lines
    (before that) and n_dropped. A null text counts as one empty line, and other columns are ignored."""
    bitmaps = saved(keep_bitmaps(docs, least_documents, least_length, id_column, text_column))
    flags = F.flatten(F.transform("keep", lambda n, k: F.array_repeat(k % 2 == 0, n)))
    marked = F.arrays_zip(lines_of(F.col("text")).alias("line"), flags.alias("kept"))
    left = F.transform(F.filter(marked, lambda x: F.coalesce(x["kept"], F.lit(True))), lambda x: x["line"])
    return (_rows(docs, id_column, text_column).join(bitmaps, ROW, "left")
            .select("doc_id", F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
                    F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")))
