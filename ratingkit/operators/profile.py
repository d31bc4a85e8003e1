"""Descriptive profiling of stored ratings and the wide table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import top_k_with_ties
from .wide import (WIDE_COLUMNS, count_with_null, enrich_ratings, movie_rollup,
                   rated_catalog, stack_rows, with_catalogue)

# The four tags the descriptive questions ask about.
QUIZ_TAGS = ["Drama", "Comedy", "Thriller", "Romance"]
# The two star values the descriptive questions count.
QUIZ_VALUES = [0.0, 3.0]


def table_shape(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows and columns of the wide table (rows equal those of ``ratings``)."""
    n_columns = len(enrich_ratings(ratings, movies).columns)
    return ratings.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(n_columns).cast("long").alias("n_columns"))


def item_activity(ratings: DataFrame) -> DataFrame:
    """Rating rows per ``movie_id``; a null id forms one group."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Rating rows per ``user_id``."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rating rows per star value; null and off-scale values kept."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def rating_fraction_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows by rating modulo 1 (0 for whole stars, 0.5 for half)."""
    fraction = F.pmod(F.col("rating"), F.lit(1.0)).alias("fraction")
    return ratings.groupBy(fraction).agg(F.count(F.lit(1)).alias("n"))


def count_rating_value(ratings: DataFrame, values: list[float]) -> DataFrame:
    """One row per requested value with its number of exactly equal ratings."""
    aggs = [F.count_if(F.col("rating") == F.lit(float(v))).alias(f"_v{i}")
            for i, v in enumerate(values)]
    row = ratings.agg(*aggs)
    return stack_rows(row, "value", "n",
                      [(float(v), F.col(f"_v{i}")) for i, v in enumerate(values)])


def distinct_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct users, movies, titles and tag sets of the wide table.

    A null counts as one more value. Titles and tag sets are counted over
    the rated catalogue, one row per rated movie, which is equivalent to
    counting them over the wide table and far smaller.
    """
    n_users = ratings.agg(count_with_null("user_id")).scalar()
    return rated_catalog(ratings, movies).agg(
        n_users.alias("n_users"),
        count_with_null("movie_id").alias("n_movies"),
        count_with_null("title").alias("n_titles"),
        count_with_null("genres").alias("n_tag_sets"))


def null_audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per (wide row, null column), naming the column."""
    wide = enrich_ratings(ratings, movies)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in WIDE_COLUMNS])
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in WIDE_COLUMNS])
    return wide.filter(any_null).select(
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column"), *WIDE_COLUMNS)


def count_tag_matches(ratings: DataFrame, movies: DataFrame,
                      patterns: list[str]) -> DataFrame:
    """Wide rows whose tag set matches each regular expression, in one pass."""
    per_movie = with_catalogue(movie_rollup(ratings), movies)
    aggs = [F.coalesce(F.sum(F.when(F.col("genres").rlike(p), F.col("n"))), F.lit(0)).alias(f"_p{i}")
            for i, p in enumerate(patterns)]
    row = per_movie.agg(*aggs)
    return stack_rows(row, "pattern", "n", [(p, F.col(f"_p{i}")) for i, p in enumerate(patterns)])


def exact_tag_set_counts(ratings: DataFrame, movies: DataFrame, values: list[str]) -> DataFrame:
    """Wide rows whose whole tag set equals one of the values; no row for no match."""
    per_movie = with_catalogue(movie_rollup(ratings), movies)
    return (per_movie.filter(F.col("genres").isin(values))
            .groupBy("genres").agg(F.sum("n").alias("n")))


def duplicate_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated ``(movie_id, title)`` pairs whose title belongs to several pairs."""
    pairs = rated_catalog(ratings, movies).select("movie_id", "title").distinct()
    # Counts combine before they move, so that movies without a title don't gather in one task.
    shared = pairs.groupBy(F.col("title").alias("_title")).count().filter("count > 1")
    return pairs.join(shared, F.col("title").eqNullSafe(F.col("_title")), "left_semi")


def duplicate_title_activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count and catalogue entry of each movie that shares its title."""
    ids = duplicate_titles(ratings, movies).select(F.col("movie_id").alias("_id"))
    per_movie = with_catalogue(movie_rollup(ratings), movies)
    return (per_movie.join(ids, per_movie["movie_id"].eqNullSafe(ids["_id"]), "left_semi")
            .select("movie_id", "n", "title", "genres"))


def most_rated_items(ratings: DataFrame, movies: DataFrame, k: int = 1) -> DataFrame:
    """Movies ranked at most ``k`` by rating count (ties kept), with catalogue data."""
    counts = movie_rollup(ratings.filter(F.col("movie_id").isNotNull()))
    top = top_k_with_ties(counts, "n", k)
    return with_catalogue(top, movies).select("movie_id", "n", "title", "genres")


def top_rating_values(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Star values ranked at most ``k`` by frequency, ties kept, with the rank."""
    return top_k_with_ties(rating_distribution(ratings), "n", k, rank_col="rank")


def quiz_answers(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The descriptive questions about the wide table, one row per question."""
    frac = F.pmod(F.col("rating"), F.lit(1.0))
    rollup = movie_rollup(
        ratings,
        r0=F.count_if(F.col("rating") == F.lit(QUIZ_VALUES[0])),
        r3=F.count_if(F.col("rating") == F.lit(QUIZ_VALUES[1])),
        whole=F.count_if(frac == F.lit(0.0)),
        half=F.count_if(frac == F.lit(0.5)),
    )
    n_users = ratings.agg(count_with_null("user_id")).scalar()
    per_movie = with_catalogue(rollup, movies)
    tag_sums = {t: F.coalesce(F.sum(F.when(F.col("genres").contains(t), F.col("n"))), F.lit(0))
                for t in QUIZ_TAGS}
    row = per_movie.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("r0"), F.lit(0)).alias("rating_0"),
        F.coalesce(F.sum("r3"), F.lit(0)).alias("rating_3"),
        F.count(F.lit(1)).alias("movies"),
        n_users.alias("users"),
        *[v.alias(f"tag_{t}") for t, v in tag_sums.items()],
        F.coalesce(F.sum("whole"), F.lit(0)).alias("whole_stars"),
        F.coalesce(F.sum("half"), F.lit(0)).alias("half_stars"),
    )
    n_columns = len(enrich_ratings(ratings, movies).columns)
    questions = ["rows", "columns", "rating_0", "rating_3", "movies", "users",
                 *[f"tag_{t}" for t in QUIZ_TAGS], "whole_stars", "half_stars"]
    items = [(q, (F.lit(n_columns) if q == "columns" else F.col(q)).cast("double")) for q in questions]
    return stack_rows(row, "question", "answer", items)


def explore_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Profile checks before modelling, one row per check."""
    rollup = movie_rollup(
        ratings,
        nu=F.count_if(F.col("user_id").isNull()),
        nr=F.count_if(F.col("rating").isNull()),
        nt=F.count_if(F.col("rated_at").isNull()),
    )
    per_movie = with_catalogue(rollup, movies)
    n_users = ratings.agg(count_with_null("user_id")).scalar()
    n_shared = duplicate_titles(ratings, movies).agg(F.count(F.lit(1))).scalar()
    row = per_movie.agg(
        n_users.alias("users"),
        F.count(F.lit(1)).alias("movies"),
        count_with_null("title").alias("titles"),
        n_shared.alias("shared_title_movies"),
        F.coalesce(F.sum("nu"), F.lit(0)).alias("null_user_id"),
        F.coalesce(F.sum(F.when(F.col("movie_id").isNull(), F.col("n"))), F.lit(0)).alias("null_movie_id"),
        F.coalesce(F.sum("nr"), F.lit(0)).alias("null_rating"),
        F.coalesce(F.sum("nt"), F.lit(0)).alias("null_rated_at"),
        F.coalesce(F.sum(F.when(F.col("title").isNull(), F.col("n"))), F.lit(0)).alias("null_title"),
        F.coalesce(F.sum(F.when(F.col("genres").isNull(), F.col("n"))), F.lit(0)).alias("null_genres"),
    )
    checks = ["users", "movies", "titles", "shared_title_movies", "null_user_id", "null_movie_id",
              "null_rating", "null_rated_at", "null_title", "null_genres"]
    return stack_rows(row, "check", "value", [(c, F.col(c).cast("long")) for c in checks])


def movie_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie: title, tags, rating count, mean rating and offset.

    The offset is the movie's mean rating less the global mean over rows
    with a movie id and a rating, as in the item effect model.
    """
    train = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    mu = train.agg(F.avg("rating")).scalar()
    stats = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.avg("rating").alias("mean_rating"))
    out = movies.select("movie_id", "title", "genres").join(stats, "movie_id", "left")
    return out.select("movie_id", "title", "genres",
                      F.coalesce(F.col("n"), F.lit(0)).alias("n"),
                      "mean_rating",
                      (F.col("mean_rating") - mu).alias("b_i"))


def user_profile(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows with a rating and movie, their mean, and the user offset.

    The offset is the user's mean of ``rating - mu - b_i`` over training rows
    (a movie id and a rating), as in the item + user effect model; users
    with no such row have ``n = 0`` and null mean and offset.
    """
    from ..models.bias import fit_bias
    train = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    effects = fit_bias(train)
    stats = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    users = ratings.select("user_id").distinct()
    return (users.join(stats, "user_id", "left").join(effects.users.select("user_id", "b_u"), "user_id", "left")
            .select("user_id", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean_rating", "b_u"))
