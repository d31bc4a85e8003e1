"""Packing of tokenized documents into training sequences of a fixed length, by sum of squares.

Bins are open sequences, and a bin's gap is the room left in it. Each document goes where the sum,
over all gaps, of the squared number of bins with that gap becomes smallest. This keeps gaps of all
sizes at hand, so that later documents close bins exactly. Longer documents are placed first.

Only lengths matter for a placement, so pieces are dealt evenly into groups of a bounded number of
rows and each group is packed on its own. A group leaves about a dozen more sequences than the least
possible.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import saved, small_batches
from ratingkit.llm.tokens import Encoded, word_encoder, words_without_spaces

GROUP_ROWS = 50_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``capacity``.

    ``tokenizer`` is a file of the tokenizers library whose tokenizer drops white space and case. A
    null text counts as empty and gives one piece that holds only the end id. Repeated rows are kept.
    With ``keep_ids`` the ids are returned as well.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, starts = words_without_spaces(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))
            encoded = Encoded(words, word_encoder(tokenizer))
            ids = encoded.all_ids()
            ends = np.concatenate([[0], np.cumsum(encoded.counts())])[starts]
            rows, out = [], []
            for row, (first, last) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                own = np.append(ids[first:last], np.uint32(end_id))
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes())))
                    if keep_ids:
                        out.append(part.astype(np.int32))
            taken, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(taken)), pa.array(piece.astype(np.int32)),
                       pa.array(start), pa.array(length), pa.array(crc)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(out, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(cut, PIECE + (", ids array<int>" if keep_ids else "")))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths of 1 to ``capacity`` in turn. Returns the bin of each and its offset there."""
    open_bins = np.zeros(capacity + 1, np.int64)  # by gap; the last is for a bin not yet begun
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, begun = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for item, length in enumerate(lengths):
        now, after = open_bins[length:], open_bins[:capacity + 1 - length]
        # Half the change of the sum when a bin's gap shrinks by the length. A full bin has no gap to
        # count, and a new bin takes none away.
        change = (after - now + 1).astype(float)
        change[0] = 0.5 - now[0]
        change[now == 0] = np.inf
        change[-1] = after[-1] + 0.5 if length < capacity else 0
        gap = int(length + np.argmin(change))
        if gap == capacity:
            chosen, begun = begun, begun + 1
        else:
            chosen = by_gap[gap].pop()
            open_bins[gap] -= 1
        bins[item], offsets[item] = chosen, capacity - gap
        if gap > length:
            by_gap[gap - length].append(chosen)
            open_bins[gap - length] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces, which need a length of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. Their ids are unique but not dense.
    """
    pieces = saved(pieces)
    groups = -(-pieces.count() // GROUP_ROWS) or 1
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "slot"], ascending=[False, True])
        bins, offsets = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.drop(columns=["slot", "dealt"]).assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    slot = F.monotonically_increasing_id()
    return (pieces.withColumn("slot", slot).withColumn("dealt", F.pmod(F.xxhash64("slot"), F.lit(groups)))
            .groupBy("dealt").applyInPandas(place, f"{schema}, sequence_id long, offset long"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of packed pieces that kept their ids: sequence_id and ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))
