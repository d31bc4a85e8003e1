"""Token ids of whole texts by a ``tokenizers`` file, encoding each distinct word once per batch.

A tokenizer of this kind never joins characters across a space that is followed by a visible
character, so a text's ids are those of its words in order. Corpora repeat their words, which makes
this many times faster than encoding every text and gives the same ids.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Stands for a word boundary while a batch is cut; texts that hold it are cut one by one.
_MARK = ""
# A space before another white-space character or the end of the text, where a cut could change ids.
_LOOSE_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers spell the characters below U+0250: each byte of their UTF-8 form is a
    visible character, itself where it is one in Latin-1 and else the next free one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    spelled = {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(others)}
    return {c: "".join(spelled[b] for b in chr(c).encode()) for c in range(0x250)}


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has its own core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _cut_one(text: str) -> list[str]:
    """Cut a text before single spaces only, leaving other white space inside words."""
    words: list[str] = []
    for k, part in enumerate(text.split(" ")):
        if not k:
            words.append(part)
        elif part and not part[0].isspace():
            words.append(" " + part)
        else:
            words[-1] += " " + part
    return words


def words_with_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words that begin with the space before them; joined, they give the text. Also the position in
    them at which each text starts."""
    loose = pc.or_(pc.match_substring_regex(texts, _LOOSE_SPACE), pc.match_substring(texts, _MARK))
    lists = pc.split_pattern(pc.replace_substring(texts, " ", _MARK + " "), _MARK)
    if pc.any(loose).as_py():
        cut = [_cut_one(t) for t in pc.filter(texts, loose).to_pylist()]
        lists = _merge(lists, loose, cut)
    return lists.flatten(), lists.offsets.to_numpy().astype(np.int64)


def _merge(lists: pa.Array, chosen: pa.Array, values: list[list[str]]) -> pa.Array:
    """The lists with the chosen ones replaced."""
    both = pa.concat_arrays([lists, pa.array(values, lists.type)])
    rows, mask = np.arange(len(lists)), chosen.to_numpy(zero_copy_only=False)
    rows[mask] = len(lists) + np.arange(mask.sum())
    return both.take(pa.array(rows))


def words_without_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, for a tokenizer that drops white space and case. Stops and
    commas after a letter are cut off and A-Z lower-cased, so that there are fewer distinct words."""
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-zß-öø-ÿœ])([.,])", r"\1 \2")
    lists = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))
    return lists.flatten(), lists.offsets.to_numpy().astype(np.int64)


class WordEncoder:
    """Encodes words with a byte-level tokenizer and remembers the first ones it meets.

    A word of lower-case letters below U+0250 is left as it is by normalisation and is one piece to
    the tokenizer, so its model is asked directly, which is several times faster.
    """

    REMEMBERED = 200_000
    REMEMBERED_CHARS = 100

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _byte_letters()
        self.known: dict[str, list[int]] = {}

    def encode(self, words: list[str]) -> list[list[int]]:
        ids, others = [], []
        for k, word in enumerate(words):
            found = self.known.get(word)
            if found is None:
                letters = word[1:] if word[:1] == " " else word
                if letters.isalpha() and letters.islower() and max(letters) < "\u0250":
                    found = [t.id for t in self.model.tokenize(word.translate(self.letters))]
                    if len(self.known) < self.REMEMBERED and len(word) <= self.REMEMBERED_CHARS:
                        self.known[word] = found
                else:
                    others.append(k)
            ids.append(found)
        for start in range(0, len(others), 20_000):
            part = others[start:start + 20_000]
            for k, encoding in zip(part, self.tokenizer.encode_batch_fast([words[k] for k in part], add_special_tokens=False), strict=True):
                ids[k] = encoding.ids
        return ids


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each process and file."""
    return WordEncoder(load_tokenizer(path))


class Encoded:
    """Token ids of a batch's words, stored once per distinct word."""

    def __init__(self, words: pa.Array, encoder: WordEncoder):
        coded = words.dictionary_encode()
        self.codes, ids = coded.indices.to_numpy(), encoder.encode(coded.dictionary.to_pylist())
        self.sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), np.uint32, int(self.sizes.sum()))
        self.first = np.cumsum(self.sizes) - self.sizes

    def counts(self) -> np.ndarray:
        """Tokens of each word in turn."""
        return self.sizes[self.codes]

    def all_ids(self) -> np.ndarray:
        """Ids of all words in turn."""
        counts = self.counts()
        ends = np.cumsum(counts)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[self.codes] - ends + counts, counts)]
