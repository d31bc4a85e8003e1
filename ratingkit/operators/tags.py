"""Tags of movies: long form, vocabulary, indicators and per-user counts.

Tags are kept in long form, ``(movie_id, tag)`` or an array per movie, so
the work is proportional to the tags present; wide 0/1 columns are built
only on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.tags import tag_array
from .ranking import top_k_with_ties
from .wide import movie_rollup, rated_catalog

def movie_tag_arrays(movies: DataFrame) -> DataFrame:
    """``(movie_id, tags)`` with the array of each catalogue movie's tags."""
    return movies.select("movie_id", tag_array("genres").alias("tags"))


def movie_tags(movies: DataFrame) -> DataFrame:
    """One row per catalogue movie and each of its tags."""
    return movie_tag_arrays(movies).select("movie_id", F.explode("tags").alias("tag"))


def tag_vocabulary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct tags of the rated movies."""
    cat = rated_catalog(ratings, movies)
    return cat.select(F.explode(tag_array("genres")).alias("tag")).distinct()


def collect_vocabulary(ratings: DataFrame, movies: DataFrame) -> list[str]:
    """The rated movies' tags, sorted by name; they become column names, so the plan needs them all."""
    return [r["tag"] for r in tag_vocabulary(ratings, movies).orderBy("tag").collect()]


def indicator_names(n: int) -> list[str]:
    """Positional column names ``g01``, ``g02`` ... (tags differing only in case
    cannot be column names in Spark)."""
    width = max(2, len(str(n)))
    return [f"g{i + 1:0{width}d}" for i in range(n)]


def tag_indicators(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, list[str]]:
    """Each rated movie with one 0/1 column per vocabulary tag, named by position.

    Returns the frame and the vocabulary, whose i-th tag is column i.
    """
    vocab = collect_vocabulary(ratings, movies)
    cat = rated_catalog(ratings, movies).filter(F.col("movie_id").isNotNull())
    tags = tag_array("genres")
    cols = [F.array_contains(tags, F.lit(t)).cast("int").alias(name)
            for t, name in zip(vocab, indicator_names(len(vocab)))]
    return cat.select("movie_id", *cols), vocab


def tag_set_item_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies per whole tag-set string (null forming one group)."""
    return rated_catalog(ratings, movies).groupBy("genres").agg(
        F.count(F.lit(1)).alias("n_movies"))


def top_tag_sets(ratings: DataFrame, movies: DataFrame, k: int = 30) -> DataFrame:
    """Tag sets ranked at most ``k`` by the number of rated movies, ties kept."""
    return top_k_with_ties(tag_set_item_counts(ratings, movies), "n_movies", k, rank_col="rank")


def user_tag_set_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's rating rows per whole tag-set string."""
    cat = movies.select("movie_id", "genres")
    return (ratings.select("user_id", "movie_id").join(cat, "movie_id", "left")
            .groupBy("user_id", "genres").agg(F.count(F.lit(1)).alias("n")))


def _ratings_with_tags(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return ratings.join(movie_tag_arrays(movies), "movie_id", "left")


def user_tag_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's rating rows of movies carrying each tag; zeros absent.

    The join carries one tag array per rating and the explode happens after
    it, in the same stage as the partial aggregation.
    """
    return (_ratings_with_tags(ratings.select("user_id", "movie_id"), movies)
            .select("user_id", F.explode("tags").alias("tag"))
            .groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("n")))


def unpivot_tag_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every user with a count for every vocabulary tag, zeros included.

    A user's counts form a map with at most one entry per tag, which is then
    read for each tag of the vocabulary, so users are never joined to tags.
    """
    counts = (_ratings_with_tags(ratings.select("user_id", "movie_id"), movies)
              .select("user_id", F.explode_outer("tags").alias("tag"))
              .groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("n")))
    entry = F.when(F.col("tag").isNotNull(), F.struct("tag", "n"))
    users = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
    vocabulary = tag_vocabulary(ratings, movies).agg(F.sort_array(F.collect_list("tag"))).scalar()
    return (users.select("user_id", "counts", F.explode(vocabulary).alias("tag"))
            .select("user_id", "tag", F.coalesce(F.try_element_at("counts", "tag"), F.lit(0).cast("long")).alias("n")))


def tag_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per tag: wide rows whose movie carries it, and their mean rating."""
    rollup = movie_rollup(ratings, n_rated=F.count("rating"), s=F.sum("rating"))
    per_tag = (rollup.join(movie_tag_arrays(movies), "movie_id", "inner")
               .select(F.explode("tags").alias("tag"), "n", "n_rated", "s")
               .groupBy("tag").agg(F.sum("n").alias("n"), F.sum("n_rated").alias("n_rated"),
                                   F.sum("s").alias("s")))
    return per_tag.select("tag", "n", F.when(F.col("n_rated") > 0,
                                             F.col("s") / F.col("n_rated")).alias("mean_rating"))
