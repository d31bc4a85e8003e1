"""Change of ratings over time, apart from changes in who rates and what is rated.

An intercept and shrunken effects of movies, users and months are fitted together by least squares. A
user's effect follows directly from the others, so only these are searched for, by conjugate gradients.
Moving all movies, or all months, up and the intercept down hardly changes the fit, which would slow
the search; each step therefore solves for the three common levels exactly. The ratings are dealt by user
once. A step then reads them once and shuffles only sums. The number of steps depends on how entangled the effects are, hardly on the
number of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..scratch import discard, saved, saved_by

INTERCEPT, MOVIE, MONTH = range(3)
# Ratings whose users one task handles.
TASK_ROWS = 1_000_000
# The effects of so many movies are sent to all tasks; those of a larger catalogue are joined by a shuffle.
SENT_MOVIES = 2_000_000


def _sums_less_users(cells: DataFrame, value: Column, penalty: float) -> DataFrame:
    """``(part, id, q)``: the value added up for the intercept, each movie and each month, after taking
    from each user's rows what the user's effect explains."""
    own = Window.partitionBy("user_id")
    cells = cells.withColumn("v", value).withColumn("share", F.sum("v").over(own) / (F.sum("n").over(own) + penalty))
    left = F.col("v") - F.col("n") * F.col("share")
    parts = F.array(*(F.struct(F.lit(part).alias("part"), key.cast("long").alias("id"), left.alias("v"))
                      for part, key in ((INTERCEPT, F.lit(0)), (MOVIE, F.col("movie_id")), (MONTH, F.col("month")))))
    return cells.select(F.inline(parts)).groupBy("part", "id").agg(F.sum("v").alias("q"))


def _by_part(unknowns: DataFrame, **sums: str) -> dict[str, np.ndarray]:
    """Sums of expressions over the intercept, the movies and the months."""
    rows = unknowns.groupBy("part").agg(*(F.sum(F.expr(e)).alias(name) for name, e in sums.items())).collect()
    out = {name: np.zeros(3) for name in sums}
    for row in rows:
        for name in sums:
            out[name][row["part"]] = row[name]
    return out


def month_effects(cells: DataFrame, mean: float, penalty: float, tolerance: float) -> DataFrame:
    """``(month, effect)`` of cells with user_id, movie_id, month (a number), n and s, their count and sum of ratings."""
    counts = (cells.select("n", F.inline(F.array(*(F.struct(F.lit(part).alias("part"), key.cast("long").alias("id"))
                                                   for part, key in ((INTERCEPT, F.lit(0)), (MOVIE, F.col("movie_id")), (MONTH, F.col("month")))))))
              .groupBy("part", "id").agg(F.sum("n").alias("n")))
    own = F.when(F.col("part") == INTERCEPT, 0.0).otherwise(penalty)
    start = _sums_less_users(cells, F.col("s") - F.col("n") * mean, penalty)
    unknowns = saved(counts.join(start, ["part", "id"]).select(
        "part", "id", own.alias("own"), (F.col("n") + own).alias("d"), F.lit(0.0).alias("x"), F.col("q").alias("r")))
    sums = _by_part(unknowns, n="1", r="r", rr="r * r / d")
    free = cells.groupBy("user_id").agg(F.sum("n").alias("n")).agg(F.sum(F.col("n") * penalty / (F.col("n") + penalty))).first()[0]
    sent = sums["n"][MOVIE] <= SENT_MOVIES
    levels = np.linalg.inv(np.full((3, 3), free) + penalty * np.diag([0.0, sums["n"][MOVIE], sums["n"][MONTH]]))

    def direction(shift: np.ndarray) -> Column:
        """The residual, scaled, plus the shift of its part."""
        return F.col("r") / F.col("d") + F.element_at(F.array(*map(F.lit, shift.tolist())), F.col("part") + 1)

    shift = levels @ sums["r"]
    energy = sums["rr"].sum() + shift @ sums["r"]
    unknowns = unknowns.withColumn("p", direction(shift))
    while energy > tolerance:
        held = saved(unknowns)
        p = {part: held.filter(F.col("part") == part) for part in range(3)}
        common = p[INTERCEPT].first()["p"]
        movies = p[MOVIE].select(F.col("id").alias("movie_id"), F.col("p").alias("p_i"))
        steps = (cells.join(F.broadcast(movies) if sent else movies, "movie_id")
                 .join(F.broadcast(p[MONTH].select(F.col("id").alias("month"), F.col("p").alias("p_t"))), "month"))
        q = _sums_less_users(steps, F.col("n") * (F.col("p_i") + F.col("p_t") + common), penalty)
        tried = saved(held.join(q, ["part", "id"]).withColumn("q", F.col("q") + F.col("own") * F.col("p")))
        sums = _by_part(tried, pq="p * q", r="r", q="q", rr="r * r / d", rq="r * q / d", qq="q * q / d")
        length = energy / sums["pq"].sum()
        left = sums["r"] - length * sums["q"]
        shift = levels @ left
        before, energy = energy, (sums["rr"] - 2 * length * sums["rq"] + length ** 2 * sums["qq"]).sum() + shift @ left
        unknowns = (tried.withColumn("x", F.col("x") + length * F.col("p")).withColumn("r", F.col("r") - length * F.col("q"))
                    .withColumn("p", direction(shift) + energy / before * F.col("p")).drop("q"))
        discard(held)
    return unknowns.filter(F.col("part") == MONTH).select(F.col("id").alias("month"), F.col("x").alias("effect"))


def rating_drift(ratings: DataFrame, penalty: float = 2.0, tolerance: float = 1e-8) -> DataFrame:
    """``(month, n, mean_rating, level)`` for each UTC month in which ratings were given.

    ``level`` is what the month's mean had been with an average mix of movies and users: the overall mean
    plus the month's effect, measured from the average effect. ``penalty`` shrinks all effects.
    ``tolerance`` bounds the squared error that the search leaves, whatever the number of rows.
    Rows without a movie, rating or time are left out.
    """
    month = F.unix_date(utc_month(F.col("rated_at"))).cast("long")
    given = ratings.filter("movie_id is not null and rating is not null and rated_at is not null")
    tasks = max(given.count() // TASK_ROWS + 1, ratings.sparkSession.sparkContext.defaultParallelism)
    cells = saved_by(given.select("user_id", "movie_id", month.alias("month"), "rating").repartition(tasks, "user_id")
                     .groupBy("user_id", "movie_id", "month").agg(F.count("*").alias("n"), F.sum("rating").alias("s")), "user_id", tasks)
    months = saved(cells.groupBy("month").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    total = months.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    mean = total["s"] / total["n"] if total["n"] else 0.0
    effects = month_effects(cells, mean, penalty, tolerance) if total["n"] else months.select("month", F.lit(0.0).alias("effect"))
    rows = saved(months.join(effects, "month"))
    usual = rows.agg(F.sum(F.col("n") * F.col("effect")) / F.sum("n")).first()[0] or 0.0
    return rows.select(F.date_from_unix_date(F.col("month").cast("int")).alias("month"), "n", (F.col("s") / F.col("n")).alias("mean_rating"),
                       (F.lit(mean) + F.col("effect") - usual).alias("level"))
