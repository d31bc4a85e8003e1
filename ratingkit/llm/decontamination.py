"""Benchmark passages in documents, found despite small edits.

An item may differ from its copy in a document by a number of edits that grows with its length. If
the item is split into one piece more than that number, at least one piece must appear unchanged. An
automaton finds all pieces of all items in one pass over a document, and the text around each hit is
then measured with Myers' bit-parallel edit distance.

Case and the kind of white space don't matter: letters are lower-cased and each white-space character
counts as a space.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import saved

LEAKS = "array<struct<item_id:long,start:int,end:int,distance:int>>"
BLOCK_CHARS = 4_000_000
_SPACES = str.maketrans(dict.fromkeys("\t\n\x0b\x0c\r\x85\xa0  ", " "))


def plain(text: str) -> str:
    """The form in which texts are compared; it has as many code points as the text."""
    text = text.translate(_SPACES)
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def pieces(length: int, budget: int) -> list[tuple[int, int]]:
    """Bounds of ``budget`` + 1 pieces of nearly equal length."""
    cuts = [k * length // (budget + 1) for k in range(budget + 2)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def closest_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """Myers' algorithm: the least distance, if at most ``most``, of the pattern to any part of the
    text, and where the first such part ends."""
    masks: dict[str, int] = {}
    for k, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << k
    last, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    up, down, score, best = full, 0, len(pattern), None
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = equal | down
        equal |= ((equal & up) + up) ^ up
        more, less = down | ~(equal | up) & full, up & equal
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(across | more) & full, more & across
        if score <= most and (best is None or score < best[0]):
            best = score, end
    return best


class Finder:
    """All pieces of a block of items, ready to search documents."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items = [(item, text, int(len(text) * rate)) for item, text in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget) in enumerate(self.items):
            for start, end in pieces(len(text), budget):
                found.setdefault(text[start:end], []).append((k, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        if found:
            self.automaton.make_automaton()

    def leaks(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item, start, end and distance of every passage; one item's passages don't overlap."""
        reached: dict[int, int] = {}
        if not self.items:
            return
        for at, places in self.automaton.iter(text):
            for k, piece_end in places:
                item, wanted, budget = self.items[k]
                start = at + 1 - piece_end
                if at < reached.get(k, 0):
                    continue
                if start >= 0 and text.startswith(wanted, start):
                    found = start, start + len(wanted), 0
                elif budget:
                    first = max(0, start - budget, reached.get(k, 0))
                    window = text[first:start + len(wanted) + budget]
                    ahead = closest_end(wanted, window, budget)
                    if ahead is None:
                        continue
                    end = first + ahead[1]
                    back = closest_end(wanted[::-1], text[first:end][::-1], budget)
                    found = end - back[1], end, back[0]
                else:
                    continue
                reached[k] = found[1]
                yield item, *found


def with_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.08, text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every row with all its columns, and ``leaks``, the benchmark passages in its text.

    A passage has item_id, start, end (code points, end exclusive) and distance, at most ``rate`` edits
    per character of the item. Null and blank items and texts match nothing; items without an id are
    searched and reported with a null id. A column named leaks is replaced.

    A benchmark of up to ``BLOCK_CHARS`` characters is one function on the text. A longer one is searched in
    blocks, one after the other: only one is in memory at a time, and each writes the passages that it finds.
    """
    items = (benchmark.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"))
             .filter("trim(text) <> ''").distinct())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    if blocks == 1:
        return docs.withColumn("leaks", _finder(_held(items), rate)(text))
    key = f"row_{uuid.uuid4().hex}"
    rows = saved(docs.withColumn(key, F.monotonically_increasing_id()))  # stored, so that every block sees the same keys
    found = []
    for block in range(blocks):
        held = _held(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
        found.append(saved(rows.select(key, _finder(held, rate)(text).alias("found")).filter(F.size("found") > 0)))
        held.destroy()
    leaks = reduce(DataFrame.unionByName, found).groupBy(key).agg(F.flatten(F.collect_list("found")).alias("leaks"))
    return (rows.drop("leaks").join(leaks, key, "left").drop(key)
            .withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAKS))))


def _held(items: DataFrame) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast([(r["item_id"], plain(r["text"]).strip()) for r in items.collect()])


def _finder(held: Broadcast, rate: float) -> Callable[[Column], Column]:
    @F.pandas_udf(LEAKS)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder([(i, t) for i, t in held.value if t], rate)
        for part in texts:
            yield pd.Series([[dict(zip(("item_id", "start", "end", "distance"), leak, strict=True)) for leak in finder.leaks(plain(text))]
                             for text in part], index=part.index, dtype=object)

    return find


def leaked_passages(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per passage that ``with_leaks`` found: doc_id, item_id, start, end and distance."""
    return found.select(F.col(id_column).alias("doc_id"), F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def without_leaks(found: DataFrame) -> DataFrame:
    """The rows in which ``with_leaks`` found no passage, without its column."""
    return found.filter(F.size("leaks") == 0).drop("leaks")
