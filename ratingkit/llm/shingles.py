"""Word shingles of whole texts as 64-bit hashes, computed for a batch of texts at once.

Words are maximal runs of characters other than ASCII white space, with A-Z lower-cased. A text's
shingle set holds its distinct runs of ``width`` words; a text with fewer words has the whole word
sequence as its only shingle, and a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every output bit depends on every input bit."""
    shift = np.uint64(32)
    values = (values ^ (values >> shift)) * _FINAL
    values = (values ^ (values >> shift)) * _FINAL
    return values ^ (values >> shift)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the position in them at which each text starts
    (one more entry than texts). Each distinct word is hashed once."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    codes = coded.indices.to_numpy()
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(filled)])
    return hashes[codes[filled]], before[starts]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text in turn, the sorted distinct hashes of its shingles."""
    words, starts = word_hashes(texts)
    whole = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        whole = whole * _ODD + words[k:k + len(whole)]
    whole = mix(whole)
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end - start >= width:
            yield np.unique(whole[start:end - width + 1])
        elif end > start:
            short = np.array([end - start], np.uint64)
            for word in words[start:end]:
                short = np.bitwise_xor(short * _ODD, word)
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)
