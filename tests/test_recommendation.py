"""Recommendations equal those found by scoring every movie for every user."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from ratingkit.models import bias
from ratingkit.models.recommendation import CatalogueBlock, recommend
from ratingkit.operators.keys import training_rows


def test_recommendations_match_scoring_all_pairs(spark):
    draw = random.Random(8)
    tags = ["|".join(draw.sample("ABCDE", draw.randint(0, 3))) or "(no genres listed)" for _ in range(60)]
    movies = spark.createDataFrame([(i, f"m{i}", t) for i, t in enumerate(tags)], "movie_id long, title string, genres string")
    rows = [(u, m, draw.choice([1.0, 2.0, 3.0, 4.0, 5.0, None])) for u in range(40) for m in draw.sample(range(64), draw.randint(1, 50))]
    rows += [(99, m, 4.0) for m in range(64)]  # nothing is left for this user
    rows += [(98, 1, None), (97, None, 3.0)]   # unknown to the model
    ratings = spark.createDataFrame(rows + rows[:20], "user_id long, movie_id long, rating double")
    model = bias.fit_tag_model(training_rows(ratings), movies)
    users, items = (ratings.filter("movie_id is not null and rating is not null").select(c).distinct() for c in ("user_id", "movie_id"))
    pairs = bias.with_tag_inputs(users.crossJoin(items), model)
    scores = pairs.select("user_id", "movie_id", bias.predictions(pairs, "user_tag", 1.5).alias("p")).collect()
    seen = {(u, m) for u, m, _ in rows}
    want = {}
    for user, movie, p in sorted(scores, key=lambda r: (-round(r.p, 9), r.movie_id)):
        if (user, movie) not in seen and len(want.setdefault(user, [])) < 5:
            want[user].append((movie, round(p, 9)))
    for size in (500, 7):  # one block of movies, and several
        got = {}
        for r in recommend(model, ratings, 1.5, 5, size).orderBy("user_id", "rank").collect():
            got.setdefault(r.user_id, []).append((r.movie_id, round(r.prediction, 9)))
            assert r.rank == len(got[r.user_id])
        assert got == {u: found for u, found in want.items() if found}
    assert 99 not in want or not want[99]
    empty = ratings.limit(0)
    assert recommend(bias.fit_tag_model(empty, movies), empty).count() == 0


def _catalogue_and_users():
    """Many tag sets, of which the smaller ones have better movies, and users with 0 to 5 tag effects."""
    draw = random.Random(4)
    tags = [sorted(draw.sample("ABCDEFGH", draw.randint(0, 5))) for _ in range(900)] + [[t] for t in "ABCDEFGH" for _ in range(15)]
    movies = pd.DataFrame({"movie_id": range(len(tags)), "offset": [round(draw.uniform(1, 3), 1) + (len(t) == 1) for t in tags], "tags": tags})
    users = []
    for user in range(40):
        own = draw.sample("ABCDEFGHI", user % 6)
        rated = draw.sample(range(2000), 30) + (list(range(900, 930)) if user % 8 == 0 else [])
        users.append({"user_id": user, "b_u": draw.uniform(-1, 1), "tags": own, "effects": [draw.gauss(0, 1) for _ in own], "rated": sorted(set(rated))})

    def order(user):
        effects = dict(zip(user["tags"], user["effects"]))
        scores = [(-round(o + user["b_u"] + (sum(effects.get(t, 0) for t in ts) / len(ts) if ts else 0), 9), m) for m, o, ts in movies.itertuples(index=False)]
        return sorted(pair for pair in scores if pair[1] not in user["rated"])

    schema = pa.schema([("user_id", pa.int64()), ("b_u", pa.float64()), ("tags", pa.list_(pa.string())), ("effects", pa.list_(pa.float64())), ("rated", pa.list_(pa.int64()))])
    return CatalogueBlock.of(movies), pa.RecordBatch.from_pylist(users, schema), [order(user) for user in users]


def test_few_tag_sets_are_searched_for_most_users():
    block, users, orders = _catalogue_and_users()
    leading = block.leading(10)
    assert len(leading.weights) < len(block.weights) / 4
    few = np.bincount(leading.rated(users.column("rated"))[0], minlength=len(users)) <= 5
    assert 0 < few.sum() < len(few)
    for part, chosen in ((leading, few), (block, ~few)):
        got = {}
        for user, rank, movie in (row for found in part.best(users.filter(pa.array(chosen)), 5) for row in zip(*(c.to_pylist() for c in found.columns[:3]))):
            got.setdefault(user, []).append(movie)
            assert rank == len(got[user])
        assert got == {user: [movie for _, movie in orders[user][:5]] for user in np.flatnonzero(chosen)}


def test_places_are_counted_for_many_users_at_once():
    block, users, orders = _catalogue_and_users()
    places = [(0, 7, len(order) - 1) for order in orders]
    liked = [[{"movie_id": order[at][1], "score": -order[at][0]} for at in own] for order, own in zip(orders, places)]
    asked = users.append_column("liked", pa.array(liked, pa.list_(pa.struct([("movie_id", pa.int64()), ("score", pa.float64())]))))
    counted = [found.column("ahead").to_pylist() for found in block.ahead(asked)]
    assert counted == [[at for own in places for at in own]]


def test_places_in_many_tag_sets_need_little_memory():
    """Users are compared with a few tag sets at a time, not with all at once."""
    draw = np.random.default_rng(3)
    tags = [list(some) for size in range(6) for some in combinations("ABCDEFGHIJKLMNOP", size)]
    tags += [tags[k] for k in draw.integers(0, 40, 2000)]
    movies = pd.DataFrame({"movie_id": range(len(tags)), "offset": draw.integers(2, 10, len(tags)) / 2, "tags": tags})
    block, users = CatalogueBlock.of(movies), []
    effects, offsets = draw.normal(0, 1, (600, 16)) * (draw.random((600, 16)) < 0.3), draw.normal(0, 1, 600)
    weights = np.array([[tag in some for tag in "ABCDEFGHIJKLMNOP"] for some in tags]) / np.maximum([len(some) for some in tags], 1)[:, None]
    want = []
    for user, (own, b_u) in enumerate(zip(effects, offsets)):
        scores, liked = np.round(movies["offset"].to_numpy() + b_u + weights @ own, 9), int(draw.integers(len(tags)))
        want.append(int((scores > scores[liked]).sum() + (scores[:liked] == scores[liked]).sum()))
        users.append({"user_id": user, "b_u": b_u, "tags": list("ABCDEFGHIJKLMNOP"), "effects": own.tolist(), "rated": [],
                      "liked": [{"movie_id": liked, "score": movies["offset"][liked] + b_u + weights[liked] @ own}]})
    liked_type = pa.list_(pa.struct([("movie_id", pa.int64()), ("score", pa.float64())]))
    schema = pa.schema([("user_id", pa.int64()), ("b_u", pa.float64()), ("tags", pa.list_(pa.string())), ("effects", pa.list_(pa.float64())),
                        ("rated", pa.list_(pa.int64())), ("liked", liked_type)])
    batch = pa.RecordBatch.from_pylist(users, schema)
    tracemalloc.start()
    found = [place for part in block.ahead(batch) for place in part.column("ahead").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == want
    assert peak < 8e6  # every user's terms for all 6885 tag sets take 33 MB
