"""Exact token counts of texts and of all their prefixes, by dynamic programming.

Byte-pair encoding has a useful property: tokens in a row are the encoding of their text exactly if every
two neighbours are the encoding of theirs. So the last token of a prefix is the one that ends there and
may follow the last token of the prefix before it, and the count is one more than that prefix's. One pass
over a text gives its count at every place. Questions about truncation and budgets are then answered from
these counts, and no part of a text is encoded for them.

Distinct words are gone through once per batch, and a process remembers the first ones that it meets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import small_batches
from ratingkit.llm.tokens import load_tokenizer, words_with_spaces

# Pieces that the tokenizer cuts off as a whole, though their prefixes are an apostrophe and a letter.
CONTRACTIONS = {"'ll", "'re", "'ve"}
SPACE = "\u0120"  # how the tokenizer spells a space
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")


class PrefixTable:
    """Token counts of every prefix of a word or text, for a byte-level tokenizer.

    Such a tokenizer first cuts a text into pieces of letters, digits or other characters. A prefix is cut
    in the same way, apart from contractions and from white space, whose last character goes to the next
    piece only if there is one.
    """

    REMEMBERED = 200_000
    REMEMBERED_CHARS = 100
    REMEMBERED_PAIRS = 5_000_000

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        self.model, self.cut = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self.spelled = {token: k for token, k in tokenizer.get_vocab(with_added_tokens=False).items() if [t.id for t in self.model.tokenize(token)] == [k]}
        self.endings = ahocorasick.Automaton()
        for token, k in self.spelled.items():
            self.endings.add_word(token, (token, k, len(token)))
        self.endings.make_automaton()
        self.follows: dict[int, bool] = {}
        self.known: dict[str, np.ndarray] = {}

    def piece(self, letters: str) -> list[int]:
        """Counts after 0, 1, ... bytes of one piece, spelled as the tokenizer does."""
        counts, last = [0] * (len(letters) + 1), [("", 0, 0)] * (len(letters) + 1)
        follows, size = self.follows, len(self.spelled) * 2
        for end, token in self.endings.iter(letters):
            if counts[end + 1]:
                continue
            start = end + 1 - token[2]
            if start:
                before = last[start]
                pair = before[1] * size + token[1]
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = [t.id for t in self.model.tokenize(before[0] + token[0])] == [before[1], token[1]]
                if not fits:
                    continue
            counts[end + 1], last[end + 1] = counts[start] + 1, token
        return counts

    def plain(self, text: str) -> list[int]:
        """Counts after 1, 2, ... code points of a text in which special strings are ordinary ones."""
        if text.isascii() and text.removeprefix(" ").isalpha():
            return self.piece(text.replace(" ", SPACE))[1:]
        out, total = [], 0
        for letters, (start, end) in self.cut(text):
            counts = self.piece(letters)
            if letters in CONTRACTIONS:
                counts[2] = 2
            out += [total + n for n in self.by_character(text[start:end], counts)]
            total += counts[-1]
        for run in _SPACES.finditer(text):
            start, end = run.span()
            before = out[start - 1] if start else 0
            [(letters, _)] = self.cut(run.group())
            out[start:end] = [before + n for n in self.by_character(run.group(), self.piece(letters))]
        return out

    @staticmethod
    def by_character(text: str, counts: list[int]) -> list[int]:
        """Counts after each character, from those after each byte."""
        if len(counts) == len(text) + 1:
            return counts[1:]
        return [counts[end] for end in accumulate(1 + (c > "\x7f") + (c > "\u07ff") + (c > "\uffff") for c in text)]

    def prefixes(self, text: str) -> list[int]:
        """Counts after 1, 2, ... code points of a text."""
        found = self.known.get(text)
        if found is None:
            if len(self.follows) > self.REMEMBERED_PAIRS:
                self.follows.clear()
            found, total, at = [], 0, 0
            for special in self.special.finditer(text):
                counts = [0, *self.plain(text[at:special.end() - 1])]  # until it is complete
                found += [total + n for n in counts[1:]]
                total, at = total + counts[special.start() - at] + 1, special.end()
                found.append(total)
            rest = self.plain(text[at:])
            found = [*found, *(total + n for n in rest)] if at else rest
            if len(self.known) < self.REMEMBERED and len(text) <= self.REMEMBERED_CHARS:
                self.known[text] = found
        return found


@lru_cache(maxsize=4)
def prefix_table(path: str) -> PrefixTable:
    """One table for each process and file."""
    return PrefixTable(path)


class PrefixCounts:
    """Token counts at every place of a batch of texts, held once for each distinct word."""

    def __init__(self, texts: pa.Array, tokenizer: str):
        words, self.starts = words_with_spaces(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded, table = words.dictionary_encode(), prefix_table(tokenizer)
        self.codes = coded.indices.to_numpy()
        self.inside = [table.prefixes(word) for word in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, self.inside), np.int64, len(self.inside))
        totals = np.fromiter((counts[-1] if len(counts) else 0 for counts in self.inside), np.int64, len(self.inside))
        self.tokens = np.concatenate([[0], np.cumsum(totals[self.codes])])  # before each word
        self.chars = np.concatenate([[0], np.cumsum(sizes[self.codes])])

    def totals(self) -> np.ndarray:
        return np.diff(self.tokens[self.starts])

    def longest_prefixes(self, limit: int) -> np.ndarray:
        """Code points of each text's longest prefix of at most ``limit`` tokens."""
        first, last = self.starts[:-1], self.starts[1:]
        ends = np.minimum(np.searchsorted(self.tokens, self.tokens[first] + limit, side="right") - 1, last)
        chars = self.chars[ends] - self.chars[first]
        for row in np.flatnonzero(ends < last):  # the limit falls into the next word
            fits = np.flatnonzero(np.array(self.inside[self.codes[ends[row]]]) <= limit - (self.tokens[ends[row]] - self.tokens[first[row]]))
            chars[row] += fits[-1] + 1 if len(fits) else 0
        return chars

    def every_prefix(self) -> list[np.ndarray]:
        """For each text, the tokens of its first 1, 2, ... code points."""
        return [np.array([self.tokens[w] - self.tokens[first] + n for w in range(first, last) for n in self.inside[self.codes[w]]], np.int32)
                for first, last in zip(self.starts[:-1], self.starts[1:], strict=True)]


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: the id, n_bytes (UTF-8), n_tokens, over_limit, and fitting_chars, the code points of
    the longest prefix that keeps to the limit.

    ``tokenizer`` is a byte-level file of the tokenizers library. A null text counts as empty and
    has no tokens. Rows with repeated or null ids are counted like any other, and an empty table
    gives an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts = PrefixCounts(batch.column("text"), tokenizer)
            totals = counts.totals()
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(totals), pa.array(totals > limit),
                 pa.array(counts.longest_prefixes(limit))],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    rows = _texts(docs, id_column, text_column)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def prefix_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, and tokens, an array whose k-th element is the token count of the text's first
    k code points. It takes four bytes for each character, so store it only for texts that are cut
    at many places. A null or empty text has an empty array."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts = PrefixCounts(batch.column("text"), tokenizer).every_prefix()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "tokens"])

    rows = _texts(docs, id_column, text_column)
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>")
