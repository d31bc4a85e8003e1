"""Text quality by votes of the nearest labelled documents in a latent-semantic space.

A text is described by how its words are written, not by which words they are: the shape of each
word (letters, capitals and digits collapsed, other characters kept), each pair of neighbouring
shapes, and whether a word repeats the one before it. This carries over between languages and needs
few labels. Weighted term counts of a labelled sample are reduced by a singular value decomposition,
every document is projected into the same space, and its most similar sample vectors vote with
weights that grow with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import small_batches
from ratingkit.llm.shingles import mix

BUCKETS = 1024


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed terms, one row per text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, starts = lists.flatten().dictionary_encode(), lists.offsets.to_numpy().astype(np.int64)
    shapes = words.dictionary
    for pattern, shape in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, shape)
    hashes = pd.util.hash_array(shapes.to_numpy(zero_copy_only=False), categorize=False) if len(shapes) else np.zeros(0, np.uint64)
    codes = words.indices.to_numpy()
    shape, text = hashes[codes], np.repeat(np.arange(len(texts)), np.diff(starts))
    beside = text[1:] == text[:-1]
    repeated = np.where(codes[1:] == codes[:-1], np.uint64(1), np.uint64(2))
    terms = [(text, mix(shape)), (text[1:][beside], mix(shape[1:] * np.uint64(3) + shape[:-1])[beside]),
             (text[1:][beside], mix(repeated)[beside])]
    cells = np.concatenate([t * BUCKETS + (h % np.uint64(BUCKETS)).astype(np.int64) for t, h in terms])
    return np.bincount(cells, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)


@dataclass(frozen=True)
class NeighbourVote:
    """A fitted classifier; its size is bounded by the size of the labelled sample."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float
    neighbours: int

    @staticmethod
    def project(counts: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
        share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * weights
        vectors = (share @ axes).astype(np.float32)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> NeighbourVote:
        if not len(labels):
            return cls(np.ones(BUCKETS), np.zeros((BUCKETS, 1)), np.zeros((0, 1), np.float32), labels, 0.5, 0)
        weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * weights
        axes = np.linalg.eigh(share.T.astype(float) @ share)[1][:, ::-1][:, :dimensions]
        return cls(weights, axes, cls.project(counts, weights, axes), labels.astype(np.float32),
                   float(labels.mean()), min(neighbours, len(labels)))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among each row's nearest sample rows, from 0 to 1. A row without
        terms gets the share of label 1 in the sample."""
        out = np.full(len(counts), self.prior)
        vectors, filled = self.project(counts, self.weights, self.axes), counts.any(axis=1)
        if not self.neighbours:
            return out
        for start in range(0, len(counts), 256):
            cosines = vectors[start:start + 256] @ self.vectors.T
            nearest = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, :self.neighbours]
            votes = np.exp(20 * (np.take_along_axis(cosines, nearest, axis=1) - 1)).astype(float)
            share = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
            out[start:start + 256] = np.where(filled[start:start + 256], share, self.prior)
        return np.clip(out, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", sample: int = 4000, dimensions: int = 48, neighbours: int = 15) -> NeighbourVote:
    """Fit on at most ``sample`` rows of ``labels``, those whose ids hash lowest, and their documents.

    Rows with a null id or label are left out. Without any labelled document every score is 0.5.
    """
    some = (labels.select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("label")).dropna()
            .orderBy(F.xxhash64("labelled"), "label").limit(sample))
    # The sample's size is bounded, so the documents need no shuffle to meet it.
    chosen = docs.join(F.broadcast(some), docs[id_column] == some["labelled"]).select(F.coalesce(text_column, F.lit("")).alias("text"), "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            counts = [row.astype("<u4").tobytes() for row in term_counts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column("label")], ["counts", "label"])

    rows = chosen.mapInArrow(count, "counts binary, label int").toPandas()
    counts = np.frombuffer(b"".join(map(bytes, rows["counts"])), "<u4").reshape(-1, BUCKETS)
    return NeighbourVote.fit(counts.astype(np.float32), rows["label"].to_numpy(), dimensions, neighbours)


def quality_scores(docs: DataFrame, model: NeighbourVote, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """Every row with all its columns, and score and predicted (1 from the threshold on) after them.

    Columns of those names are replaced. A null text counts as empty.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.concatenate([held.value.scores(term_counts(pa.array(part.iloc[k:k + 1000], pa.large_string())))
                                            for k in range(0, len(part), 1000)] or [np.zeros(0)]))

    return (docs.withColumn("score", score(F.col(text_column).cast("string")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
