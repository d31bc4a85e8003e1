"""Compression of vectors to a few bytes: one codebook for each part of a vector (product quantization).

A codebook is fitted in rounds. Each round assigns every vector part to the nearest entry and moves the
entries to the mean of their parts. Most parts keep their entry, and bounds prove that without looking at
the other entries: when a part is compared with all entries, the distance to its second nearest one is
kept, stamped with the round. The codebooks of all rounds are kept too. Later, no other entry can be nearer
than that distance less the furthest that any other entry lies from where it was at the stamp. This net
displacement is never more than the sum of the moves in between. Only a part whose own entry isn't nearer
than this bound is compared with all entries again.

Codebooks have a fixed size and pass through the driver. Vectors, codes and bounds stay in tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import discard, saved

PARTS = 4
ENTRIES = 256
ROUNDS = 4


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to integer entries, as long as they stay below 2^63."""
    widest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * points.shape[1] * float(widest) ** 2 < 2 ** 53:  # products of doubles are exact and much faster
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p ** 2).sum(axis=1)[:, None] - 2 * p @ e.T + (e ** 2).sum(axis=1)).astype(np.int64)
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


@dataclass
class Codebooks:
    """The codebooks of every round so far, each of shape (parts, entries, length of a part)."""

    history: list[np.ndarray]

    def furthest_others(self, part: int, since: int) -> np.ndarray:
        """For each entry, the furthest that any other entry of the part has moved since a round."""
        moves = np.sqrt(((self.history[-1][part] - self.history[since][part]).astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(moves)
        furthest = np.full(len(moves), moves[order[-1]])
        furthest[order[-1]] = moves[order[-2]] if len(moves) > 1 else 0.0
        return furthest

    def assign(self, part: int, points: np.ndarray, codes: np.ndarray, seconds: np.ndarray, stamps: np.ndarray) -> int:
        """Bring codes and bounds of one part of many vectors up to date, in place. Returns how many
        points were compared with all entries. A stamp of -1 marks points without a bound."""
        entries, now = self.history[-1][part], len(self.history) - 1
        own = np.sqrt(((points - entries[codes]).astype(np.float64) ** 2).sum(axis=1))
        bound = np.full(len(points), -1.0)
        for since in np.unique(stamps[stamps >= 0]):
            rows = stamps == since
            bound[rows] = seconds[rows] - self.furthest_others(part, since)[codes[rows]]
        again = np.flatnonzero(own >= bound * (1 - 1e-9) - 1e-9)  # room for rounding; ties are compared too
        if len(again):
            distances = squared_distances(points[again], entries)
            codes[again] = distances.argmin(axis=1)  # the lower entry of equals
            distances[np.arange(len(again)), codes[again]] = np.iinfo(np.int64).max
            seconds[again], stamps[again] = np.sqrt(distances.min(axis=1).astype(np.float64)), now
        return len(again)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.array(list(values), pa.list_(kind))


def assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """The rows with codes, bounds and stamps for the newest codebooks."""
    parts, width = len(books.history[0]), books.history[0].shape[2]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), parts * width)
            codes, seconds, stamps = (_matrix(batch.column(name), parts).copy() for name in ("codes", "seconds", "stamps"))
            for part in range(parts):
                state = [np.ascontiguousarray(values[:, part]) for values in (codes, seconds, stamps)]
                books.assign(part, points[:, part * width:(part + 1) * width], *state)
                codes[:, part], seconds[:, part], stamps[:, part] = state
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), batch.column("vector"), _lists(codes, pa.int32()),
                 _lists(seconds, pa.float64()), _lists(stamps, pa.int32())], ["id", "label", "vector", "codes", "seconds", "stamps"])

    return rows.mapInArrow(update, rows.schema)


def moved(rows: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The codebooks after each entry goes to the rounded-down mean of its parts; unused ones stay."""
    parts, size, width = entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * size, np.int64), np.zeros((parts * size, width), np.int64)
        for batch in batches:
            points = _matrix(batch.column("vector"), parts * width).reshape(-1, width)
            slots = (_matrix(batch.column("codes"), parts) + np.arange(parts) * size).ravel()
            order = np.argsort(slots, kind="stable")
            used, first = np.unique(slots[order], return_index=True)
            if len(used):
                sums[used] += np.add.reduceat(points[order], first, axis=0)
                counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(sums[used], pa.int64())], ["slot", "n", "sums"])

    partial = rows.select("vector", "codes").mapInArrow(add_up, "slot bigint, n bigint, sums array<bigint>")
    totals = partial.groupBy("slot").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[k]) for k in range(width))).alias("sums"))
    new = entries.copy().reshape(parts * size, width)
    for row in totals.collect():  # one row for each entry
        new[row["slot"]] = np.array(row["sums"], np.int64) // row["n"]
    return new.reshape(entries.shape)


def coded(rows: DataFrame, entries: np.ndarray) -> DataFrame:
    """id, label, code and error of assigned rows."""
    parts, _, width = entries.shape

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, codes = _matrix(batch.column("vector"), parts * width), _matrix(batch.column("codes"), parts)
            nearest = entries[np.arange(parts), codes].reshape(len(points), -1)
            digits = codes.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)], pa.string()),
                 pa.array(((points - nearest) ** 2).sum(axis=1))], ["id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.select("id", "label", "vector", "codes").mapInArrow(finish, f"id {kinds['id']}, label {kinds['label']}, code string, error bigint")


def vector_codes(vectors: DataFrame, scale: int = 1024, rounds: int = ROUNDS, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks they refer to.

    Components are scaled and rounded down to integers, below 2^28 in size. Each codebook begins with the
    parts of the vectors with the smallest ids (equal ids by vector, rows without an id last). The codes
    have id, label, code (two hex digits for each part) and error, the squared distance to what the code
    stands for. Vectors that are null or hold a null or non-finite component are left out; repeated rows
    each get a row. All others need one length, a multiple of the number of parts, or a ValueError is
    raised. Without vectors, the result and the codebooks are empty.
    """
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = saved(vectors.filter(F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), whole.alias("vector"),
        *(F.array_repeat(F.lit(value), PARTS).alias(name) for name, value in (("codes", 0), ("seconds", 0.0), ("stamps", -1)))))
    first = [r["vector"] for r in rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()]
    if not first:
        return rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    if len(first[0]) % PARTS or rows.filter(F.size("vector") != len(first[0])).head(1):
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    books = Codebooks([np.array(first, np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)])
    for step in range(rounds + 1):
        before, rows = rows, saved(assigned(rows, books))
        discard(before)
        if step < rounds:
            books.history.append(moved(rows, books.history[-1]))
    return coded(rows, books.history[-1]), books.history[-1]


def with_label_errors(codes: DataFrame, entries: np.ndarray) -> DataFrame:
    """The codes with label_error, the errors of all vectors of the same label (those without one count
    together), and a digest of the codebooks."""
    codes = saved(codes)
    totals = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
