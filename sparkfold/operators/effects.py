"""Effects of users and items on a rating, fitted together so that neither hides in the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.joins import join_lookup
from sparkfold.session import bucketed, cut_lineage


# Ratings of one task of a round. Each task sends one sum for each item among them.
RATINGS_PER_TASK = 10_000_000
# Items whose effects every executor can hold, at some 50 bytes each.
MOST_BROADCAST_ITEMS = 2_000_000


def item_effects(ratings: DataFrame, shrinkage: float, tolerance: float = 1e-6) -> DataFrame:
    """How far each item lies above the mean rating once its users' leniency is taken out.

    ``ratings`` (user, item, rating) has one row for each user and item. The effects of users
    and items are those with the smallest squared error plus ``shrinkage`` times their own
    squares. Each round solves for all users given the items, then the other way round; the
    error falls every time, and rounds end when no item moves by more than ``tolerance``.
    Returns (item, item_effect, mean), ``mean`` being that of all ratings.

    Ratings are shuffled once and stored by user. A round solves for users where their ratings
    lie, so it sends sums of items and no ratings.
    """
    n_ratings, mean = ratings.agg(F.count(F.lit(1)), F.avg("rating")).first()
    cores = ratings.sparkSession.sparkContext.defaultParallelism

    def solved(rows: DataFrame, key: str, other: Column) -> DataFrame:
        rest = F.col("rating") - F.lit(mean).cast("double") - other
        return rows.groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + shrinkage)).alias(f"{key}_effect"))

    items = cut_lineage(solved(ratings, "item", F.lit(0.0)))
    with bucketed(ratings.select("user", "item", "rating"), "user", max(cores, -(-n_ratings // RATINGS_PER_TASK)),
                  "ratings-by-user") as by_user:
        while True:
            users = solved(join_lookup(by_user, items, "item", most=MOST_BROADCAST_ITEMS),
                           "user", F.col("item_effect"))
            before, items = items, cut_lineage(
                solved(by_user.join(users.hint("shuffle_hash"), "user"), "item", F.col("user_effect")))
            moved = F.abs(F.col("item_effect") - F.col("before"))
            most = items.join(before.withColumnRenamed("item_effect", "before"), "item").agg(F.max(moved)).first()[0]
            if most is None or most <= tolerance:
                return items.withColumn("mean", F.lit(mean).cast("double"))
