"""The best unrated movies for every user, without scoring every movie for every user.

A prediction is the mean, the user's and the movie's offsets, and a term that depends only on the user and
on the movie's tags. So within a tag set, movies rank alike for everyone, by their offsets. Most movies
can't lead anybody's list, as others with fewer tags and higher offsets come before them for every user. The
rest is found once. Users are then compared with its tag sets, many at a time, and with the movies of the
few sets that reach their k-th best.

The catalogue goes to the tasks in blocks of a fixed size, so that its size doesn't matter; a usual one is
a single block. Users are never joined to movies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..scratch import discard, saved
from .bias import TagModel

BLOCK_MOVIES = 500_000
# Predictions are compared after rounding to this many decimals, and equal ones by movie id.
DECIMALS = 9
SLACK = 2 * 10.0 ** -DECIMALS
# User terms held at once: users of a chunk times tag sets.
CHUNK_TERMS = 4_000_000
# Places are counted for this many liked movies at once.
CHUNK_PLACES = 4000
SETS_AT_ONCE = 32
# Movies of tag sets up to this size are compared one by one. A byte can count those of SETS_AT_ONCE sets.
SMALL_SET = 7
# Steps for each movie of a larger set by which its offsets are looked up.
CELLS = 8
# Rated movies that a user may have among the leading ones.
SPARE = 10


@dataclass
class CatalogueBlock:
    """Movies by tag set, the largest set first, and within a set by falling offset."""

    ids: np.ndarray
    offsets: np.ndarray       # mean plus movie offset
    starts: np.ndarray        # first movie of each tag set, and the end
    tags: pa.Array            # vocabulary
    weights: np.ndarray       # tag sets x tags: 1 / size of the set for its tags
    by_id: np.ndarray         # positions in order of id
    stride: float             # more than offsets differ
    places: np.ndarray        # rising over the whole block: tag set times stride, less offset

    @classmethod
    def of(cls, movies: pd.DataFrame) -> CatalogueBlock:
        """From rows of movie_id, offset and tags, a sorted list."""
        sets, codes = {}, np.zeros(len(movies), np.int64)
        for row, tags in enumerate(movies["tags"]):
            codes[row] = sets.setdefault(tuple(tags), len(sets))
        vocabulary = sorted({tag for tags in sets for tag in tags})
        place = {tag: k for k, tag in enumerate(vocabulary)}
        weights = np.zeros((len(sets), len(vocabulary)))
        for tags, row in sets.items():
            for tag in tags:
                weights[row, place[tag]] = 1 / len(tags)
        return cls._sorted(movies["movie_id"].to_numpy(), movies["offset"].to_numpy(), codes, pa.array(vocabulary, pa.string()), weights)

    @classmethod
    def _sorted(cls, ids: np.ndarray, offsets: np.ndarray, codes: np.ndarray, tags: pa.Array, weights: np.ndarray) -> CatalogueBlock:
        by_size = np.argsort(-np.bincount(codes, minlength=len(weights)), kind="stable")
        codes, weights = np.argsort(by_size)[codes], weights[by_size]
        order = np.lexsort((ids, -offsets, codes))
        stride = float(np.ptp(offsets)) + 3
        return cls(ids[order], offsets[order], np.searchsorted(codes[order], np.arange(len(weights) + 1)),
                   tags, weights, np.argsort(ids[order]), stride, codes[order] * stride - offsets[order])

    def leading(self, count: int) -> CatalogueBlock:
        """The movies that can be among anybody's first ``count``. Each of the others has so many of these before it, for every user.

        The term of a tag set is the mean of its tags' effects. Of any two parts of the set, one has a term at least
        as high, whoever the user is. So where both parts have ``count`` movies with higher offsets, the set's movie is never needed.
        """
        last = self.starts[:-1] + count - 1
        own = np.where(last < self.starts[1:], self.offsets[np.minimum(last, len(self.offsets) - 1)], -np.inf)
        levels, tag_sets, known = own.copy(), [frozenset(np.flatnonzero(row).tolist()) for row in self.weights], {}
        for row in sorted(range(len(tag_sets)), key=lambda row: len(tag_sets[row])):
            tags = tag_sets[row]
            if len(tags) > 1:
                alone = {tag: known.get(frozenset([tag]), -np.inf) for tag in tags}
                levels[row] = max(own[row], min(alone.values()), *(min(level, known.get(tags - {tag}, -np.inf)) for tag, level in alone.items()))
            known[tags] = levels[row]
        codes = np.repeat(np.arange(len(tag_sets)), np.diff(self.starts))
        # Of equal offsets in a set, those with the lowest ids come first for everyone.
        behind = (np.arange(len(codes)) > last[codes]) & (self.offsets == own[codes])
        kept = (self.offsets >= levels[codes] - SLACK) & ~behind
        rows, codes = np.unique(codes[kept], return_inverse=True)
        return self._sorted(self.ids[kept], self.offsets[kept], codes, self.tags, self.weights[rows])

    def positions(self, movie_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given movies are in this block, and where those stand."""
        at = np.minimum(np.searchsorted(self.ids, movie_ids, sorter=self.by_id), len(self.ids) - 1)
        found = self.by_id[at]
        known = np.flatnonzero(self.ids[found] == movie_ids)
        return known, found[known]

    def rated(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The row and the position of every movie of this block in lists of ids."""
        known, positions = self.positions(lists.flatten().to_numpy())
        return pc.list_parent_indices(lists).to_numpy()[known], positions

    def effects(self, tags: pa.ListArray, effects: pa.ListArray) -> np.ndarray:
        """Every user's effect of each tag of the vocabulary, from a list of tags and one of effects."""
        per_user = np.zeros((len(tags), len(self.tags)))
        known = pc.index_in(tags.flatten().cast(pa.string()), value_set=self.tags)
        rows, columns = pc.list_parent_indices(tags).to_numpy(), pc.fill_null(known, -1).to_numpy()
        per_user[rows[columns >= 0], columns[columns >= 0]] = effects.flatten().to_numpy()[columns >= 0]
        return per_user

    def terms(self, tags: pa.ListArray, effects: pa.ListArray) -> np.ndarray:
        """The tag term of every user (a list of tags and one of effects) for every tag set."""
        return self.effects(tags, effects) @ self.weights.T

    def _above(self, bounds: np.ndarray, tag_sets: np.ndarray) -> np.ndarray:
        """For each of the tag sets, the end of its movies whose offset is above the bound."""
        bounds = np.clip(bounds, self.offsets.min() - 1, self.offsets.max() + 1)
        return np.searchsorted(self.places, tag_sets * self.stride - bounds)

    def ahead(self, users: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """(user_id, movie_id, ahead): how many movies that a user hasn't rated stand before each of the user's liked ones."""
        chunk = max(1, CHUNK_TERMS // (len(self.tags) + 1))
        for start in range(0, len(users), chunk):
            some = users.slice(start, chunk)
            effects, user_offsets = self.effects(some.column("tags"), some.column("effects")), some.column("b_u").to_numpy()
            liked, owner = some.column("liked").flatten(), pc.list_parent_indices(some.column("liked")).to_numpy()
            movie_ids, scores = (pc.struct_field(liked, name).to_numpy() for name in ("movie_id", "score"))
            before = -self._rated_before(effects, user_offsets, some.column("rated"), owner, movie_ids, scores)
            for first in range(0, len(owner), CHUNK_PLACES):
                own = slice(first, first + CHUNK_PLACES)
                before[own] += self._before(effects[owner[own]], user_offsets[owner[own]], movie_ids[own], scores[own])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (some.column("user_id").to_numpy()[owner], movie_ids, before)], ["user_id", "movie_id", "ahead"])

    def _rated_before(self, effects: np.ndarray, user_offsets: np.ndarray, lists: pa.ListArray, owner: np.ndarray, movie_ids: np.ndarray,
                      scores: np.ndarray) -> np.ndarray:
        """How many movies that the owner has rated stand before each of the given ones."""
        raters, rated = self.rated(lists)
        tag_sets = np.searchsorted(self.starts, rated, side="right") - 1
        terms = np.zeros(len(rated))
        for tag in range(len(self.tags)):
            terms += effects[raters, tag] * self.weights[tag_sets, tag]
        values = np.concatenate([scores, self.offsets[rated] + user_offsets[raters] + terms])
        users, is_rated = np.concatenate([owner, raters]), np.arange(len(values)) >= len(owner)
        order = np.lexsort((np.concatenate([movie_ids, self.ids[rated]]), -np.round(values, DECIMALS), users))
        reached = np.empty(len(order), np.int64)
        reached[order] = np.cumsum(is_rated[order])
        return reached[:len(owner)] - np.searchsorted(np.sort(raters), owner)

    def _before(self, effects: np.ndarray, user_offsets: np.ndarray, movie_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How many movies of the block, rated or not, stand before each of the given ones, which have a row of tag effects each."""
        # A few tag sets at a time are compared with all of the given movies, so that the numbers stay in the processor's cache.
        # Movies with an offset from the lower bound on are counted, and those that are close to it are compared after rounding.
        inputs = np.vstack([-effects.T, scores - user_offsets - SLACK])
        before = np.zeros(len(scores), np.int64)
        for first in range(0, len(self.weights), SETS_AT_ONCE):
            weights = self.weights[first:first + SETS_AT_ONCE]
            bounds = np.column_stack([weights, np.ones(len(weights))]) @ inputs
            n_large = int(np.count_nonzero(np.diff(self.starts[first:first + len(bounds) + 1]) > SMALL_SET))
            close = [self._count_large(first + k, bounds[k], before) for k in range(n_large)]
            if n_large < len(bounds):
                close.append(self._count_small(first + n_large, bounds[n_large:], before))
            before -= self._behind(*(np.concatenate(part) for part in zip(*close)), user_offsets, movie_ids, scores)
        return before

    def _behind(self, first: np.ndarray, n: np.ndarray, item: np.ndarray, bound: np.ndarray, user_offsets: np.ndarray, movie_ids: np.ndarray,
                scores: np.ndarray) -> np.ndarray:
        """How many movies in runs close to a bound stand behind the given ones, or are these."""
        mixed = self.offsets[first] != self.offsets[first + n - 1]
        if mixed.any():  # runs of one movie each
            times = np.where(mixed, n, 1)
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            first, n, item, bound = np.repeat(first, times) + step, np.repeat(np.where(mixed, 1, n), times), np.repeat(item, times), np.repeat(bound, times)
        terms = scores[item] - user_offsets[item] - SLACK - bound
        found, wanted = np.round(self.offsets[first] + user_offsets[item] + terms, DECIMALS), np.round(scores[item], DECIMALS)
        # Of equal scores, those with lower ids come first, and they stand in order of id.
        low, high = first + np.where(found > wanted, n, 0), first + np.where(found < wanted, 0, n)
        while (still := low < high).any():
            middle = np.where(still, (low + high) // 2, first)
            less = self.ids[middle] < movie_ids[item]
            low, high = np.where(still & less, middle + 1, low), np.where(still & ~less, middle, high)
        return np.bincount(item, first + n - low, len(scores)).astype(np.int64)

    def _count_small(self, first: int, bounds: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Add to ``before`` the movies of small tag sets from their bounds on.

        Returns runs of movies close to a bound: the first, their number, and the bound's column and value.
        """
        starts = self.starts[first:first + len(bounds) + 1]
        ranks = [starts[:-1][np.diff(starts) > rank] + rank for rank in range(int(np.diff(starts).max(initial=0)))]
        near, clear, upper = np.zeros(len(before), np.uint8), np.zeros(len(before), np.uint8), bounds + 2 * SLACK
        for places in ranks:
            offsets = self.offsets[places][:, None]
            near += (bounds[:len(places)] <= offsets).view(np.uint8).sum(axis=0, dtype=np.uint8)
            clear += (upper[:len(places)] < offsets).view(np.uint8).sum(axis=0, dtype=np.uint8)
        before += near
        columns = np.flatnonzero(near != clear)
        close = []
        for places in ranks:
            offsets, low = self.offsets[places][:, None], bounds[:len(places), columns]
            row, column = np.nonzero((low <= offsets) & (low + 2 * SLACK >= offsets))
            close.append((places[row], np.ones(len(row), np.int64), columns[column], low[row, column]))
        return tuple(np.concatenate(part) for part in zip(*close))

    def _count_large(self, tag_set: int, low: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same for one tag set with many movies."""
        rising, lowest, scale, cells = self._cells[tag_set]
        # The cell of a bound tells about how many offsets are lower. Few bounds have several more of them in their cell.
        at = cells[np.clip((low - lowest) * scale, 0, len(cells) - 1).astype(np.int64)].astype(np.int64)
        at += rising[at] < low
        more = np.flatnonzero(rising[at] < low)
        at[more] = np.searchsorted(rising, low[more])
        before += len(rising) - 1 - at
        close = np.flatnonzero(rising[at] <= low + 2 * SLACK)
        n = np.searchsorted(rising, low[close] + 2 * SLACK, side="right") - at[close]
        return self.starts[tag_set + 1] - at[close] - n, n, close, low[close]

    @cached_property
    def _cells(self) -> list[tuple[np.ndarray, float, float, np.ndarray]]:
        """For each large tag set its rising offsets and an end, and how many are below each of many evenly spaced values."""
        out = []
        for first, end in zip(self.starts, self.starts[1:]):
            if end - first <= SMALL_SET:
                break
            rising, n_cells = self.offsets[first:end][::-1], CELLS * (end - first)
            width = max(rising[-1] - rising[0], 1e-3) / n_cells
            edges = rising[0] + width * np.arange(n_cells + 2) - SLACK - 4 * np.spacing(np.abs(rising).max())
            out.append((np.append(rising, np.inf), rising[0], 1 / width, np.searchsorted(rising, edges).astype(np.int32)))
        return out

    def best(self, users: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """(user_id, rank, movie_id, prediction): the k best movies that each of the users hasn't rated."""
        chunk = max(1, CHUNK_TERMS // len(self.weights))
        for start in range(0, len(users), chunk):
            yield from self._best(users.slice(start, chunk), k)

    def _best(self, users: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        user_ids, user_offsets = users.column("user_id").to_numpy(), users.column("b_u").to_numpy()
        terms, (raters, rated) = self.terms(users.column("tags"), users.column("effects")), self.rated(users.column("rated"))
        # A user's k best are no worse than the first movies of the k best tag sets, or of more sets if some of those are rated.
        firsts, wanted = self.offsets[self.starts[:-1]] + terms, k + np.bincount(raters, minlength=len(users))
        n_sets = firsts.shape[1]
        depth = min(int(wanted.max()), n_sets)
        highest = np.sort(np.partition(firsts, n_sets - depth, axis=1)[:, n_sets - depth:], axis=1)
        floors = np.where(wanted <= n_sets, highest[np.arange(len(users)), depth - np.minimum(wanted, depth)], -np.inf) - SLACK
        owners, tag_sets = np.nonzero(firsts >= floors[:, None])
        first = self.starts[tag_sets]
        counts = np.maximum(self._above(floors[owners] - terms[owners, tag_sets], tag_sets) - first, 0)
        rated_keys, reached = np.sort(raters * len(self.ids) + rated), np.cumsum(np.bincount(owners, counts, len(users)))
        start = 0
        while start < len(users):  # as many users at once as have a bounded number of movies to compare
            end = max(start + 1, int(np.searchsorted(reached, (reached[start - 1] if start else 0) + CHUNK_TERMS, side="right")))
            own = slice(*np.searchsorted(owners, [start, end]))
            at, n = np.repeat(np.arange(own.start, own.stop), counts[own]), counts[own]
            movies, owner = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum()), owners[at]
            if len(rated_keys):
                keys = owner * len(self.ids) + movies
                unrated = rated_keys[np.minimum(np.searchsorted(rated_keys, keys), len(rated_keys) - 1)] != keys
                at, movies, owner = at[unrated], movies[unrated], owner[unrated]
            scores = self.offsets[movies] + user_offsets[owner] + terms[owner, tag_sets[at]]
            order = np.lexsort((self.ids[movies], -np.round(scores, DECIMALS), owner))
            rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) + 1
            order, rank = order[rank <= k], rank[rank <= k]
            yield pa.RecordBatch.from_arrays([pa.array(user_ids[owner[order]]), pa.array(rank, pa.int32()), pa.array(self.ids[movies[order]]),
                                              pa.array(scores[order])], ["user_id", "rank", "movie_id", "prediction"])
            start = end


def catalogue(model: TagModel) -> DataFrame:
    """``(movie_id, offset, tags)`` of the model's movies, as a written table."""
    return saved(model.effects.items.select(
        "movie_id", (model.effects.mu + F.col("b_i")).alias("offset"), F.sort_array(F.coalesce("tags", F.array().cast("array<string>"))).alias("tags")))


def catalogue_blocks(movies: DataFrame, block_movies: int = BLOCK_MOVIES) -> Iterator[CatalogueBlock]:
    """The catalogue in blocks of about a fixed number of movies, one at a time."""
    n_blocks = movies.count() // block_movies + 1
    number = F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks))
    blocks = (movies.filter(number == n).toPandas() for n in range(n_blocks))
    return (CatalogueBlock.of(block) for block in blocks if len(block))


def user_terms(model: TagModel, lam: float) -> DataFrame:
    """``(user_id, b_u, tags, effects)``: each user's offset and tag effects with penalty ``lam``."""
    entries = F.map_entries("tag_stats")
    tags = model.maps.select("user_id", F.transform(entries, lambda e: e["key"]).alias("tags"),
                             F.transform(entries, lambda e: e["value"]["s"] / (e["value"]["n"] + float(lam))).alias("effects"))
    return model.effects.users.join(tags, "user_id", "left").select(
        "user_id", "b_u", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), F.coalesce("effects", F.array().cast("array<double>")).alias("effects"))


def rated_movies(ratings: DataFrame) -> DataFrame:
    """``(user_id, rated)``: the distinct movies that any of a user's rows names."""
    return ratings.filter("movie_id is not null").groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))


def _search(users: DataFrame, block: CatalogueBlock, k: int) -> DataFrame:
    """(user_id, rank, movie_id, prediction): every user's k best movies of a block."""
    # Few users have rated many of the movies that lead somebody's list. They are compared with the whole block.
    shared = users.sparkSession.sparkContext.broadcast((block, block.leading(k + SPARE)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, leading = shared.value
        for batch in batches:
            few = np.bincount(leading.rated(batch.column("rated"))[0], minlength=len(batch)) <= SPARE
            yield from leading.best(batch.filter(pa.array(few)), k)
            yield from whole.best(batch.filter(pa.array(~few)), k)

    out = saved(users.mapInArrow(search, "user_id long, rank int, movie_id long, prediction double"))
    shared.destroy()
    return out


def recommend(model: TagModel, ratings: DataFrame, lam: float = 0.0, k: int = 10, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """``(user_id, rank, movie_id, prediction)``: for each user of the model, the k movies with the highest
    predictions of the user tag model with penalty ``lam``.

    Movies that a row of ``ratings`` names for the user are left out, also where it has no rating. Equal
    predictions (to 9 decimals) rank by movie id. A user without a movie left has no row. A task holds one
    block of the catalogue and the ids of the movies that each user of a batch has rated.
    """
    movies, users = catalogue(model), saved(user_terms(model, lam).join(rated_movies(ratings), "user_id"))
    found = [_search(users, block, k) for block in catalogue_blocks(movies, block_movies)]
    discard(users, movies)
    if not found:
        return ratings.sparkSession.createDataFrame([], "user_id long, rank int, movie_id long, prediction double")
    if len(found) == 1:
        return found[0]
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc(F.round("prediction", DECIMALS)), "movie_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("user_id", "rank", "movie_id", "prediction"))
