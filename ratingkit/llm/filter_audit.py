"""How document filters interact: what each removes alone, after the others, and in every order.

Each document gets one bit for each filter it fails. The bits of texts that repeat an earlier document's
come from a semi-join, and those of the other filters from the text itself; both are united by document.
Everything that an order of filters does follows from the number of documents with each combination of
bits, so the orders are worked out from a few rows however large the corpus is.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.scratch import saved

WHITE_SPACE = " \t\n\x0b\f\r"
FILTERS = "ABCDE"
BITS = {letter: 1 << k for k, letter in enumerate(FILTERS)}


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at the text alone: A for few words, B for repeated words, C for
    capitals and D for special characters."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words, blank = F.split(trimmed, r"[\x20\x09-\x0D]+", -1), (trimmed == "").cast("int")
    n_words, n_distinct = F.size(words) - blank, F.size(F.array_distinct(words)) - blank
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = {"A": n_words < 100, "B": 100 * n_distinct.cast("long") < 80 * n_words.cast("long"),
              "C": 100 * capitals.cast("long") > 10 * F.length(text).cast("long"), "D": text.rlike("[#$%&*|]")}
    return sum((F.when(holds, BITS[letter]).otherwise(0) for letter, holds in failed.items()), F.lit(0))


def repeats(rows: DataFrame) -> DataFrame:
    """The rows (doc_id, text, text_hash and others) whose text a smaller doc_id also has.

    Only texts whose hash occurs under several ids are compared. Each distinct one of them is looked up
    through the smallest id that has it, so a text with many copies costs one look-up for each copy.
    """
    several = saved(rows.groupBy("text_hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                    .filter("least < most").select("text_hash"))
    candidates = saved(rows.join(several, "text_hash", "left_semi"))
    first = saved(candidates.groupBy("text_hash", "text").agg(F.min("doc_id").alias("doc_id")))
    a, b = candidates.alias("a"), first.alias("b")
    return a.join(b, (F.col("a.text_hash") == F.col("b.text_hash")) & (F.col("a.text") == F.col("b.text"))
                  & (F.col("b.doc_id") < F.col("a.doc_id")), "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents of each part with each combination of failed filters,
    and how many of them are labelled good or toxic. A part holds the documents of one language."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    key = ["doc_id", "part", "text_hash"]
    found = rows.select(*key, text_failures(F.col("text")).alias("failed"), F.lit(1).alias("n"))
    repeated = repeats(rows).select(*key, F.lit(BITS["E"]).alias("failed"), F.lit(0).alias("n"))
    united = found.unionByName(repeated).groupBy(*key).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = united.join(marks, "doc_id", "left")
    return marked.groupBy("part", "failed").agg(F.sum("n").alias("n"), *(
        F.sum(F.when(F.col(mark), F.col("n")).otherwise(0)).alias(mark) for mark in ("good", "toxic")))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (the documents of a language, '' for none), filter_order and step.

    Counts of documents: kept after the step; removed by it; redundant, which fail its filter but were
    removed before; unique_fails, which fail no other filter; good_lost and toxic_lost, which it removes;
    and shapley, what the filter removes over all orders. ``docs`` has doc_id, text and lang, ``labels``
    has doc_id, quality and toxic. Null texts count as empty. Rows without an id repeat nothing, and
    repeated rows count each time. An empty table gives an empty result.
    """
    steps = F.array(*(
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(k + 1).alias("step"), F.lit(letter).alias("letter"),
                 F.lit(BITS[letter]).alias("own"), F.lit(sum(BITS[x] for x in order[:k])).alias("earlier"))
        for order in permutations(FILTERS) for k, letter in enumerate(order)))
    each = saved(failure_counts(docs, labels)).select("*", F.explode(steps).alias("s")).select("*", "s.*")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    counts = each.groupBy("part", "filter_order", "step", "letter").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")
