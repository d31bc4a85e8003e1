"""Baseline predictors: global mean, item effects, user effects, tag effects.

Effects are fitted once, in order: the mean ``mu``, the item offsets
``b_i``, the user offsets ``b_u`` on what the items leave, and finally the
per-user tag effects on the residuals. Predictions are never clipped to the
star scale, and are null when the user or movie has no training row.

``mu`` is a scalar subquery, computed once per query and used as a
constant, so no frame is cross-joined with it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.tags import movie_tag_arrays
from ..scratch import saved

# Training rows whose users one task handles. Tag sums take some 600 bytes for each row.
TASK_ROWS = 400_000


@dataclass
class BiasEffects:
    """Fitted ``mu``, item effects and user effects."""
    mu: Column
    items: DataFrame      # movie_id, n_i, s_i, b_i
    users: DataFrame      # user_id, n_u, b_u


def global_mean(train: DataFrame) -> Column:
    return train.agg(F.avg("rating")).scalar()


def item_effects(train: DataFrame, mu: Column, lam: float = 0.0) -> DataFrame:
    """``(movie_id, n_i, s_i, b_i)``: ``b_i = sum(rating - mu) / (n_i + lam)``.

    ``s_i`` is the plain sum of ratings, kept so that shrunken offsets for
    any penalty can be derived without another pass.
    """
    stats = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_i"), F.sum("rating").alias("s_i"))
    if lam == 0:
        b = F.col("s_i") / F.col("n_i") - mu
    else:
        b = (F.col("s_i") - F.col("n_i") * mu) / (F.col("n_i") + F.lit(float(lam)))
    return stats.withColumn("b_i", b)


def user_effects(train: DataFrame, items: DataFrame, mu: Column) -> DataFrame:
    """``(user_id, n_u, b_u)``: ``b_u = mean(rating - mu - b_i)`` per user."""
    joined = train.select("user_id", "movie_id", "rating").join(items.select("movie_id", "b_i"), "movie_id")
    return (joined.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_u"), F.avg(F.col("rating") - F.col("b_i")).alias("_m"))
            .select("user_id", "n_u", (F.col("_m") - mu).alias("b_u")))


def fit_bias(train: DataFrame) -> BiasEffects:
    mu = global_mean(train)
    # As written tables, effects join without keeping a much-rated movie in one task: a partition can
    # be split only where the other side isn't an aggregation on the join key.
    items = saved(item_effects(train, mu))
    return BiasEffects(mu, items, saved(user_effects(train, items, mu)))


def with_effects(df: DataFrame, effects: BiasEffects, tasks: int | None = None) -> DataFrame:
    """Left-join item and user effects (``n_i, s_i, b_i, n_u, b_u``) and ``mu``. With ``tasks``, rows are then dealt by user over so many."""
    rows, users = df.join(effects.items, "movie_id", "left"), effects.users
    if tasks:
        rows, users = rows.repartition(tasks, "user_id"), users.repartition(tasks, "user_id")
    return rows.join(users, "user_id", "left").withColumn("mu", effects.mu)


def residuals(train: DataFrame, effects: BiasEffects, tasks: int | None = None) -> DataFrame:
    """Training rows with ``residual = rating - mu - b_i - b_u`` (unshrunk)."""
    joined = with_effects(train, effects, tasks)
    return joined.withColumn("residual", F.col("rating") - F.col("mu") - F.col("b_i") - F.col("b_u"))


def user_tasks(effects: BiasEffects) -> int:
    """Over how many tasks to deal the users, so that the memory of each doesn't follow the number of ratings."""
    rows = effects.items.agg(F.sum("n_i")).first()[0] or 0
    return max(rows // TASK_ROWS + 1, effects.items.sparkSession.sparkContext.defaultParallelism)


def user_tag_stats(resid: DataFrame, movies: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(user_id, tag, n, s)``: count and residual sum of each user's rows per tag.

    Rows go to their users before they are added up. In the order of the join, a task would hold the sums
    of all users of a much-rated movie. With ``tasks`` their number is fixed: Spark would choose it by the size
    of the shuffled rows, and the sums take many times as much.
    """
    return _sums_by_tag(resid.select("user_id", "movie_id", "residual").join(movie_tag_arrays(movies), "movie_id"), tasks)


def _sums_by_tag(tagged: DataFrame, tasks: int | None) -> DataFrame:
    by_user = (tasks, "user_id") if tasks else ("user_id",)
    return (tagged.repartition(*by_user)
            .select("user_id", F.explode("tags").alias("tag"), "residual")
            .groupBy("user_id", "tag")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("residual").alias("s")))


def user_tag_effects(stats: DataFrame, lam: float = 0.0) -> DataFrame:
    """``(user_id, tag, n, effect)`` with ``effect = s / (n + lam)``."""
    return stats.select("user_id", "tag", "n",
                        (F.col("s") / (F.col("n") + F.lit(float(lam)))).alias("effect"))


def user_tag_maps(stats: DataFrame) -> DataFrame:
    """``(user_id, tag_stats)``: a map from tag to ``(n, s)`` per user.

    A user's map holds at most one entry per vocabulary tag, so the
    collected group is bounded however many ratings the user has.
    """
    entry = F.struct("tag", F.struct("n", "s"))
    return stats.groupBy("user_id").agg(F.map_from_entries(F.collect_list(entry)).alias("tag_stats"))


def tag_term(tag_sums: Column, lam: Column | float) -> Column:
    """``b_g``: the mean of the user's tag effects over all the movie's tags, from the user's ``(n, s)`` of each.

    Tags the user never rated count as 0; a movie without tags gives 0.
    """
    lam_col = lam if isinstance(lam, Column) else F.lit(float(lam))

    total = F.aggregate(tag_sums, F.lit(0.0), lambda acc, st: acc + F.coalesce(st["s"] / (st["n"] + lam_col), F.lit(0.0)))
    return F.when(F.size(tag_sums) > 0, total / F.size(tag_sums)).otherwise(F.lit(0.0))


@dataclass
class TagModel:
    """Bias effects plus per-user tag statistics on the residuals."""
    effects: BiasEffects  # its items also have their tags
    maps: DataFrame       # user_id, tag_stats
    tasks: int            # over which users are dealt


def fit_tag_model(train: DataFrame, movies: DataFrame) -> TagModel:
    effects = fit_bias(train)
    # With their tags among their effects, movies are joined once, and the rows then stay with their users.
    effects, tasks = replace(effects, items=saved(effects.items.join(movie_tag_arrays(movies), "movie_id", "left"))), user_tasks(effects)
    stats = _sums_by_tag(residuals(train.select("user_id", "movie_id", "rating"), effects, tasks), tasks)
    return TagModel(effects, saved(user_tag_maps(stats)), tasks)


def with_tag_inputs(df: DataFrame, model: TagModel) -> DataFrame:
    """``df`` with effects and ``tag_sums``, the user's ``(n, s)`` for each of the movie's tags (null if none)."""
    joined = with_effects(df, model.effects, model.tasks).join(model.maps.repartition(model.tasks, "user_id"), "user_id", "left")
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return joined.withColumn("tag_sums", F.transform(tags, lambda tag: F.try_element_at("tag_stats", tag))).drop("tags", "tag_stats")


def predictions(df: DataFrame, kind: str, lam: float = 0.0) -> Column:
    """Prediction column for a frame joined by ``with_effects``/``with_tag_inputs``."""
    mu, b_i, b_u = F.col("mu"), F.col("b_i"), F.col("b_u")
    if kind == "global_mean":
        return mu
    if kind == "item":
        return mu + b_i
    if kind == "item_user":
        return mu + b_i + b_u
    if kind == "regularized_item":
        shrunk = (F.col("s_i") - F.col("n_i") * mu) / (F.col("n_i") + F.lit(float(lam)))
        return mu + shrunk
    if kind == "user_tag":
        return mu + b_i + b_u + tag_term(F.col("tag_sums"), lam)
    raise ValueError(kind)
