"""Intermediate tables, and text batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from ratingkit.scratch import discard, saved

__all__ = ["discard", "saved", "small_batches"]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of one text column,
    or a single row where that is longer.

    The rows are copied, because some string functions of Arrow misread an array that was cast from
    a slice.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if row > start and held + size > limit:
                yield batch.take(pa.array(range(start, row)))
                start, held = row, 0
            held += int(size)
        if start < len(sizes):
            yield batch.take(pa.array(range(start, len(sizes))))
