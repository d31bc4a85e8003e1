"""Profiling operators on small frames with nulls, repeats and ties."""

from ratingkit.operators import profile
from ratingkit.operators.wide import rated_catalog


def _frames(spark):
    movies = spark.createDataFrame(
        [(1, "Same (1999)", "Drama"), (2, "Same (1999)", "Comedy-Drama"), (3, None, "drama"), (4, "Unrated", "War")],
        "movie_id long, title string, genres string")
    ratings = spark.createDataFrame(
        [(1, 1, 3.0, None), (1, 1, 3.0, None), (2, 2, 0.0, None), (2, None, 4.5, None), (3, 9, None, None),
         (3, 3, 3.0, None)],
        "user_id long, movie_id long, rating double, rated_at timestamp")
    return ratings, movies


def test_null_audit_lists_each_missing_column(spark):
    ratings, movies = _frames(spark)
    got = sorted((r["column"], -1 if r["movie_id"] is None else r["movie_id"])
                 for r in profile.null_audit(ratings, movies).collect())
    want = sorted([("rated_at", m) for m in [1, 1, 2, -1, 9, 3]] +
                  [("movie_id", -1), ("title", -1), ("genres", -1), ("rating", 9), ("title", 9),
                   ("genres", 9), ("title", 3)])
    assert got == want


def test_counts_with_nulls(spark):
    ratings, movies = _frames(spark)
    row = profile.distinct_counts(ratings, movies).collect()[0]
    assert (row["n_users"], row["n_movies"], row["n_titles"], row["n_tag_sets"]) == (3, 5, 2, 4)
    values = {r["value"]: r["n"] for r in profile.count_rating_value(ratings, [0.0, 3.0, 5.0]).collect()}
    assert values == {0.0: 1, 3.0: 3, 5.0: 0}
    assert rated_catalog(ratings, movies).count() == 5


def test_duplicates_and_ties(spark):
    ratings, movies = _frames(spark)
    dup = sorted((r["movie_id"] or 0) for r in profile.duplicate_titles(ratings, movies).collect())
    assert dup == [0, 1, 2, 3, 9]
    top = profile.most_rated_items(ratings, movies, k=1).collect()
    assert [(r["movie_id"], r["n"]) for r in top] == [(1, 2)]
    ranks = sorted((r["rank"], r["n"]) for r in profile.top_rating_values(ratings, k=2).collect())
    assert ranks[0] == (1, 3) and all(r[0] == 2 for r in ranks[1:]) and len(ranks) == 4


def test_tag_patterns_are_case_sensitive(spark):
    ratings, movies = _frames(spark)
    got = {r["pattern"]: r["n"] for r in profile.count_tag_matches(ratings, movies, ["Drama", "Comedy", "War"]).collect()}
    assert got == {"Drama": 3, "Comedy": 1, "War": 0}
