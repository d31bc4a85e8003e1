"""Near-duplicate documents by b-bit MinHash.

Documents whose shingle sets have a Jaccard similarity of at least a threshold are linked, and
linked documents form components. The steps:

1. Every document gets its shingle set, the minima of many hash functions over it, one key for each
   band of minima, and a packed signature of each minimum's lowest bits. Documents with the same set
   are represented by one of them.
2. Representatives that share a band key are candidates. A key's smallest member is its centre, and
   a centre's star holds all members of its keys, so any two candidates meet in a star. A star
   that lies wholly within another is left out.
3. Inside a star, the share of equal bits, corrected for chance agreement, estimates each pair's
   similarity. Pairs that may reach the threshold are confirmed on full shingle sets. A star too
   large for one task is dealt into blocks, and each pair of blocks is compared in a task of its own.
4. Confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.components import components
from ratingkit.llm.scratch import saved, small_batches
from ratingkit.llm.shingles import mix, shingle_sets


@dataclass(frozen=True)
class MinHash:
    """Parameters of the search.

    ``percent`` is the least similarity of a link, in hundredths. With 40 bands of 5 minima, a pair
    at 80 percent misses every band with a probability of about 1e-7. ``margin`` is how far below
    the threshold an estimate may lie before the pair is ruled out, over six standard deviations.
    A block of a star holds about ``block_rows`` documents and ``block_shingles`` shingles.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    bits: int = 4
    margin: float = 0.2
    block_rows: int = 2000
    block_shingles: int = 2_000_000

    def multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        numbers = mix(np.arange(1, 2 * self.bands * self.rows + 1, dtype=np.uint64)).astype(np.uint32)
        factors, offsets = numbers.reshape(2, -1, 1)
        return factors | np.uint32(1), offsets

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of each hash function over a non-empty set."""
        factors, offsets = self.multipliers()
        short, least = (shingles >> np.uint64(32)).astype(np.uint32), None
        for start in range(0, len(short), 2048):
            part = (factors * short[None, start:start + 2048] + offsets).min(axis=1)
            least = part if least is None else np.minimum(least, part)
        return least

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band, different between bands."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for part in minima.reshape(self.bands, self.rows).T.astype(np.uint64):
            keys = mix(keys + part)
        return keys.view(np.int64)

    def packed(self, minima: np.ndarray) -> np.ndarray:
        """The lowest bits of each mixed minimum, packed into bytes."""
        low = mix(minima.astype(np.uint64)).astype(np.uint8)[:, None] >> np.arange(self.bits, dtype=np.uint8)
        return np.packbits(low & 1)

    def estimates(self, one: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Similarity of one packed signature to each of several: the share of minima whose bits all
        agree, less what chance agreement adds."""
        differ = np.unpackbits(one ^ others, axis=1)[:, :self.bands * self.rows * self.bits]
        equal = 1 - differ.reshape(len(others), -1, self.bits).max(axis=2).mean(axis=1)
        chance = 0.5 ** self.bits
        return (equal - chance) / (1 - chance)


def sketches(docs: DataFrame, how: MinHash, id_column: str, text_column: str) -> DataFrame:
    """Per document: id, set size, a key equal for equal sets, and the band keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sizes, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), how.width):
                sizes.append(len(shingles))
                if len(shingles):
                    keys.append(f"{int(shingles.sum()):x}-{int(np.bitwise_xor.reduce(mix(shingles))):x}")
                    bands.append(how.band_keys(how.minima(shingles)))
                else:
                    keys.append(None)
                    bands.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(sketch, "id long, n_shingles long, set_key string, bands array<long>"))


def links_within(ids: np.ndarray, texts: pd.Series, how: MinHash) -> list[tuple[int, int]]:
    """Links that join the similar documents of one block, as (document, smaller document)."""
    order = np.argsort(ids, kind="stable")
    sets = list(shingle_sets(pa.array(texts.iloc[order], pa.large_string()), how.width))
    filled = [k for k, s in enumerate(sets) if len(s)]  # a repeated id may have another, empty text
    ids, sets = ids[order][filled], [sets[k] for k in filled]
    sizes = np.array([len(s) for s in sets])
    if len(ids) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(int(ids[1]), int(ids[0]))] if 100 * both >= how.percent * (sizes.sum() - both) else []
    if len(ids) < 2:
        return []
    parents = np.arange(len(ids))
    signatures = np.array([how.packed(how.minima(s)) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    by_shingle = np.argsort(shingle, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[by_shingle]
    first = np.searchsorted(shingle[by_shingle], np.arange(shingle.max() + 2))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for row in range(len(ids) - 1):
        rest = row + 1 + np.flatnonzero(parents[row + 1:] != parents[row])
        possible = rest[how.estimates(signatures[row], signatures[rest]) >= how.percent / 100 - how.margin] if len(rest) else rest
        if not len(possible):
            continue
        own = shingle[starts[row]:starts[row + 1]]
        both = np.bincount(np.concatenate([holders[first[s]:first[s + 1]] for s in own]), minlength=len(ids))[possible]
        for other in possible[100 * both >= how.percent * (sizes[row] + sizes[possible] - both)]:
            old, new = sorted((parents[row], parents[other]), reverse=True)
            parents[parents == old] = new
    return [(int(ids[k]), int(ids[p])) for k, p in enumerate(parents) if ids[k] != ids[p]]


def without_inner_stars(stars: DataFrame) -> DataFrame:
    """Leave out each star whose members all stand in the star with the least centre that its own centre
    belongs to. That centre is smaller, so of nested stars the outermost one always stays."""
    outer = saved(stars.filter("centre <> node").groupBy(F.col("node").alias("centre")).agg(F.min("centre").alias("outer")))
    outside = (stars.join(outer, "centre")
               .join(stars.select(F.col("centre").alias("outer"), "node"), ["outer", "node"], "left_anti")
               .select("centre").distinct())
    return stars.join(saved(outer.join(outside, "centre", "left_anti").select("centre")), "centre", "left_anti")


def near_duplicates(docs: DataFrame, how: MinHash = MinHash(), id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id it can reach over links,
    itself included) and kept (true for that one document).

    A null or empty text has no shingles and is linked with nothing. A null id takes no part: its
    component is null and it is kept. Rows that share an id count as one document. Other columns are
    ignored, and an empty table gives an empty result.
    """
    all_docs = saved(sketches(docs, how, id_column, text_column))
    usable = all_docs.filter("id is not null and set_key is not null")
    sets = saved(usable.groupBy("set_key").agg(F.min(F.struct("id", "n_shingles", "bands")).alias("d"))
                 .select("set_key", F.col("d.id").alias("node"), "d.n_shingles", "d.bands"))
    banded = sets.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("n"))
                   .filter("n > 1").select("band", "centre"))
    stars = saved(without_inner_stars(saved(banded.join(shared, "band").select("centre", "node", "n_shingles").distinct())))
    blocks = saved(stars.groupBy("centre").agg(F.greatest(
        F.ceil(F.count("*") / how.block_rows), F.ceil(F.sum("n_shingles") / how.block_shingles)).alias("n_blocks")))
    own = F.pmod(F.xxhash64("node"), "n_blocks")
    dealt = saved(stars.join(blocks, "centre").withColumn("own", own)
                  .select("centre", "node", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other"))
                  .select("centre", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    texts = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))

    def confirm(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_within(block["node"].to_numpy(), block["text"], how), columns=["a", "b"])

    # Only candidates' texts are moved, unless there are too many candidates to hand to every task.
    wanted = saved(stars.select("node").distinct())
    links = saved(dealt.join(texts.join(wanted, "node", "left_semi"), "node").groupBy("centre", "i", "j").applyInPandas(confirm, "a long, b long"))
    labels = components(links)
    member = sets.join(labels, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    out = all_docs.select("id", "n_shingles", "set_key").join(member, "set_key", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_column), "n_shingles",
                      F.when(F.col("id").isNotNull(), component).alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
