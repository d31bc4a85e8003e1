"""How high recommendation lists place the movies that users went on to like.

A method scores every movie that a user hasn't rated, but no list is written out: the place of a liked
movie is found by counting the movies before it in each tag set, where they stand in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..scratch import saved
from . import evaluation as ev
from .bias import TagModel, predictions, with_tag_inputs
from .recommendation import BLOCK_MOVIES, CatalogueBlock, catalogue, catalogue_blocks, rated_movies, user_terms

MOST_RATED = "most rated"
TASK_PAIRS = 4000


def liked_pairs(events: DataFrame, ratings: DataFrame, model: TagModel) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` of events rated above the mean, where the model knows both and no row
    of ``ratings`` has the user name the movie."""
    liked = events.filter(F.col("rating") > model.effects.mu).select("user_id", "movie_id").distinct()
    return (liked.join(model.effects.users, "user_id", "left_semi").join(model.effects.items, "movie_id", "left_semi")
            .join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"))


def _places(users: DataFrame, block: CatalogueBlock) -> DataFrame:
    """(user_id, movie_id, ahead): how many movies of a block stand before each of a user's liked ones."""
    shared = users.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from shared.value.ahead(batch)

    found = saved(users.mapInArrow(count, "user_id long, movie_id long, ahead long"))
    shared.destroy()
    return found


def list_quality(events: DataFrame, ratings: DataFrame, model: TagModel, item_lambda: float = 2.0, tag_lambda: float = 0.0,
                 k: int = 10, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """``(method, n_users, n_liked, n_hits, recall, mean_position)`` of five methods.

    A hit is a liked movie among a user's first k. ``mean_position`` is the mean place as a share of the movies
    that the user hasn't rated. Both are null where nobody liked a movie. A task holds one block of the
    catalogue and the movies that each user of a batch has rated or liked.
    """
    liked = saved(with_tag_inputs(liked_pairs(events, ratings, model), model))
    plain, movies = catalogue(model), model.effects.items
    none = F.array().cast("array<string>")

    def by_movie(score: Column) -> DataFrame:
        return movies.withColumn("mu", model.effects.mu).select("movie_id", score.cast("double").alias("offset"), none.alias("tags"))

    nobody = liked.select("user_id").distinct().select("user_id", F.lit(0.0).alias("b_u"), none.alias("tags"), F.array().cast("array<double>").alias("effects"))
    same_for_all = {MOST_RATED: F.col("n_i"), ev.ITEM_EFFECT: predictions(liked, "item"),
                    ev.REGULARIZED_ITEM_EFFECT: predictions(liked, "regularized_item", item_lambda)}
    methods = {name: (score, saved(by_movie(score)), nobody) for name, score in same_for_all.items()}
    for name, lam in ((ev.USER_TAG_EFFECT, 0.0), (ev.REGULARIZED_USER_TAG_EFFECT, tag_lambda)):
        methods[name] = predictions(liked, "user_tag", lam), plain, user_terms(model, lam)

    rated = saved(rated_movies(ratings).join(liked.select("user_id"), "user_id", "left_semi"))
    known = ratings.select("user_id", "movie_id").distinct().join(movies, "movie_id", "left_semi").groupBy("user_id").count()
    candidates = saved(liked.select("user_id").distinct().join(known, "user_id").select("user_id", (F.lit(movies.count()) - F.col("count")).alias("candidates")))
    return reduce(DataFrame.unionByName, (
        _quality(name, _positions(liked.withColumn("score", score.cast("double")), offsets, users.join(rated, "user_id"), block_movies), candidates, k)
        for name, (score, offsets, users) in methods.items()))


def _positions(liked: DataFrame, movies: DataFrame, users: DataFrame, block_movies: int) -> DataFrame:
    """``(user_id, movie_id, position)`` of each liked movie, from 1."""
    wanted = liked.groupBy("user_id").agg(F.collect_list(F.struct("movie_id", "score")).alias("liked"))
    asked = users.join(wanted, "user_id")
    asked = saved(asked.repartition(liked.count() // TASK_PAIRS + 1))  # by work, as the rows themselves are small
    found = [_places(asked, block) for block in catalogue_blocks(movies, block_movies)]
    if not found:
        return liked.select("user_id", "movie_id", F.lit(1).alias("position"))
    return reduce(DataFrame.unionByName, found).groupBy("user_id", "movie_id").agg((F.sum("ahead") + 1).alias("position"))


def _quality(method: str, positions: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    hits = F.count_if(F.col("position") <= k)
    return positions.join(candidates, "user_id").agg(
        F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_liked"), hits.alias("n_hits"),
        F.when(F.count("*") > 0, hits / F.count("*")).alias("recall"), F.avg(F.col("position") / F.col("candidates")).alias("mean_position"),
    ).select(F.lit(method).alias("method"), "*")
