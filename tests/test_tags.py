"""Tag parsing and the tag operators."""

from pyspark.sql import functions as F

from ratingkit.functions.tags import tag_array
from ratingkit.operators import tags


def test_tag_array_rules(spark):
    df = spark.createDataFrame([("Drama | Comedy|Drama",), ("(no genres listed)",), (None,), ("War|Cold-War||drama",)],
                               "genres string")
    got = [r["t"] for r in df.select(tag_array("genres").alias("t")).collect()]
    assert got == [["Drama", "Comedy"], [], [], ["War", "Cold-War", "drama"]]


def _frames(spark):
    movies = spark.createDataFrame([(1, "a", "old|Drama"), (2, "b", "cold"), (3, "c", None), (4, "d", "Drama")],
                                   "movie_id long, title string, genres string")
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 1, 4.0), (1, 2, 3.0), (2, 3, 2.0), (2, 9, 1.0), (3, 2, None)],
                                    "user_id long, movie_id long, rating double")
    return ratings, movies


def test_user_tag_counts_and_unpivot(spark):
    ratings, movies = _frames(spark)
    counts = {(r["user_id"], r["tag"]): r["n"] for r in tags.user_tag_counts(ratings, movies).collect()}
    assert counts == {(1, "old"): 2, (1, "Drama"): 2, (1, "cold"): 1, (3, "cold"): 1}
    full = {(r["user_id"], r["tag"]): r["n"] for r in tags.unpivot_tag_counts(ratings, movies).collect()}
    assert len(full) == 3 * 3
    assert full[(2, "old")] == 0 and full[(1, "Drama")] == 2
    assert {k: v for k, v in full.items() if v} == counts


def test_indicators_match_whole_tags(spark):
    ratings, movies = _frames(spark)
    frame, vocab = tags.tag_indicators(ratings, movies)
    assert vocab == ["Drama", "cold", "old"]
    rows = {r["movie_id"]: (r["g01"], r["g02"], r["g03"]) for r in frame.collect()}
    assert rows[2] == (0, 1, 0)
    assert rows[1] == (1, 0, 1)
    assert rows[3] == (0, 0, 0) and rows[9] == (0, 0, 0)


def test_tag_rating_counts(spark):
    ratings, movies = _frames(spark)
    got = {r["tag"]: (r["n"], r["mean_rating"]) for r in tags.tag_rating_counts(ratings, movies).collect()}
    assert got == {"old": (2, 4.0), "Drama": (2, 4.0), "cold": (2, 3.0)}
