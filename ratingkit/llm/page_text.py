"""Main text of HTML pages, by gradient-boosted trees over the nodes of each page.

Every block element and every run of text gets features: its kind, the words in its own and its
ancestors' attributes, depth, text and link density of its subtree, and how it compares with its
siblings. Boosted trees estimate whether a node belongs to the main text. A page's nodes are then
decided together: dropping an element drops all that it holds, and of all such choices the one with
the highest total log-odds is taken, so no text is kept inside something that was dropped.

Nodes of a page stay neighbouring rows from parsing to decision, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.page_layouts import MARK, Layouts
from ratingkit.llm.page_tree import PageTree
from ratingkit.llm.scratch import small_batches

NODE = "page_id long, url string, node int, parent int, text string, features array<double>"
TEXT = "page_id long, url string, text string, n_chars long"


def fit_extractor(spark: SparkSession, pages: int = 500, trees: int = 20, depth: int = 5, seed: int = 11) -> GBTClassificationModel:
    """Train on ``pages`` generated layouts. A node counts as main text if it holds any of it."""
    def examples(numbers: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in numbers:
            for number in part["id"]:
                tree = PageTree(Layouts(seed * 1_000_003 + number).page())
                marked = [float(MARK in node.text) for node in tree.nodes]
                for k in range(len(marked) - 1, 0, -1):
                    marked[tree.nodes[k].parent] = max(marked[tree.nodes[k].parent], marked[k])
                yield pd.DataFrame({"features": tree.features(), "label": marked}).iloc[1:]

    rows = spark.range(0, pages, 1, 4).mapInPandas(examples, "features array<double>, label double")
    vectors = rows.select(array_to_vector("features").alias("features"), "label").persist()
    try:
        return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, cacheNodeIds=False).fit(vectors)
    finally:
        vectors.unpersist()


def chosen(parents: list[int], odds: list[float]) -> list[bool]:
    """The best choice of nodes in which every kept node's parent is kept; the first node always is.
    Parents come before their children."""
    worth = odds[:]
    for k in range(len(parents) - 1, 0, -1):
        worth[parents[k]] += max(0.0, worth[k])
    kept = [True] * len(parents)
    for k in range(1, len(parents)):
        kept[k] = kept[parents[k]] and worth[k] > 0
    return kept


def main_text(pages: DataFrame, model: GBTClassificationModel, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars.

    The text's blocks come in page order with an empty line between them; white space inside a block
    is one space. A page without main text, or with null or empty html, has an empty text. Repeated
    pages are kept, and other columns are ignored.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html", 1 << 20):
            rows: list[list] = [[] for _ in range(6)]
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                tree = PageTree(html or "")
                for k, (node, features) in enumerate(zip(tree.nodes, tree.features(), strict=True)):
                    for column, value in zip(rows, (page_id, url if not k else None, k, node.parent, node.text, features), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, kinds, strict=True)],
                                             ["page_id", "url", "node", "parent", "text", "features"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page: list[dict] = []

        def text() -> tuple:
            odds = [math.log(min(max(n["p"], 1e-4), 1 - 1e-4) / (1 - min(max(n["p"], 1e-4), 1 - 1e-4))) for n in page]
            kept = chosen([n["parent"] for n in page], odds)
            said = "\n\n".join(n["text"] for n, k in zip(page, kept, strict=True) if k and n["text"])
            return page[0]["page_id"], page[0]["url"], said, len(said)

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                                              ["page_id", "url", "text", "n_chars"])

        for batch in batches:
            rows = []
            for node in batch.to_pylist():
                if not node["node"] and page:
                    rows.append(text())
                    page.clear()
                page.append(node)
            yield out(rows)
        if page:
            yield out([text()])

    nodes = (pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
             .mapInArrow(parse, NODE).withColumn("features", array_to_vector("features")))
    scored = model.transform(nodes).select("page_id", "url", "node", "parent", "text", vector_to_array("probability")[1].alias("p"))
    return scored.mapInArrow(decide, TEXT)

