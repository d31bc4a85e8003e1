"""Backtest of the movie and user effect model over calendar years.

Every year is scored by a model fitted on all earlier years. The fits of all years are made together: a
rating takes its movie's mean of every year along to its user, where the sums that the user's effects and
errors need are added up. So ratings are shuffled twice, however many years there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..scratch import saved


def yearly_backtest(ratings: DataFrame) -> DataFrame:
    """One row per UTC calendar year: year, n_rows, n_train (ratings of earlier years), n_scored (the
    year's ratings whose user and movie both have earlier ones) and rmse, null if none is scored.

    Ratings without a movie, a value or a time take no part.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    rows = ratings.dropna(subset=["movie_id", "rating", "rated_at"]).select("user_id", "movie_id", "rating", F.year(day).alias("year"))
    per_movie = saved(rows.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("s")))
    years = per_movie.groupBy("year").agg(F.sum("n").alias("n_rows"))
    known = sorted(r["year"] for r in years.select("year").collect())
    every = F.lit(known) if known else F.array().cast("array<int>")
    place = F.array_position(every, F.col("year")).cast("int")

    def earlier(name: str) -> Column:
        """For each year, the movie's sum over all years before it."""
        return F.transform(every, lambda year: F.aggregate("sums", F.lit(0.0), lambda total, own: total + F.when(own["year"] < year, own[name]).otherwise(0.0)))

    means = F.zip_with(earlier("s"), earlier("n"), F.try_divide).alias("means")
    items = saved(per_movie.groupBy("movie_id").agg(F.collect_list(F.struct("year", "n", "s")).alias("sums")).select("movie_id", means))
    # From a rating's own year on: it is scored with the first mean, and takes part in the fits of the later ones.
    dealt = (rows.join(items, "movie_id").select("user_id", "rating", place.alias("place"), F.slice("means", place, F.size("means")).alias("means"))
             .repartition("user_id").select("user_id", "rating", "place", F.posexplode("means").alias("ahead", "mean")).filter("mean is not null"))
    left, scored = F.col("rating") - F.col("mean"), F.col("ahead") == 0
    users = dealt.groupBy("user_id", (F.col("place") + F.col("ahead")).alias("place")).agg(
        F.avg(F.when(~scored, left)).alias("b_u"), F.count_if(scored).alias("n"), F.sum(F.when(scored, left)).alias("s"), F.sum(F.when(scored, left * left)).alias("q"))
    errors = F.col("q") - 2 * F.col("b_u") * F.col("s") + F.col("n") * F.col("b_u") * F.col("b_u")
    scores = (users.filter("b_u is not null and n > 0").groupBy("place")
              .agg(F.sum("n").alias("n_scored"), F.sqrt(F.greatest(F.sum(errors), F.lit(0.0)) / F.sum("n")).alias("rmse")))
    before = F.coalesce(F.sum("n_rows").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row for each year
    return (years.select("year", "n_rows", before.alias("n_train"), place.alias("place")).join(scores, "place", "left")
            .select("year", "n_rows", "n_train", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "rmse"))
