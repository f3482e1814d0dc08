"""Sets of plans that many users bought together."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .conversion import parse_purchases


def plan_bundles(purchases: DataFrame, min_share: float = 0.001, min_users: int = 10) -> DataFrame:
    """Sets of two or more plans bought by at least ``min_users`` users and ``min_share`` of all buyers.

    A user's basket is the set of plans they ever bought. ``lift`` compares the
    share of users who bought the whole set with what independent purchases
    of its plans would give: above 1, the plans go together. Without buyers there
    are no sets.

    Sets grow by one plan per pass, in ascending order. ``later`` holds the plans
    of a basket that may still extend a set; those that made no frequent set with it
    leave, as no larger set can hold them. Equal rows are kept once, with their number.
    """
    orders = parse_purchases(purchases).where("user_id IS NOT NULL AND plan_id IS NOT NULL")
    baskets = materialize(orders.groupBy("user_id").agg(F.array_sort(F.collect_set("plan_id")).alias("later")), "baskets")
    buyers = baskets.count()
    least = max(min_users, ceil(Fraction(str(min_share)) * buyers), 1)
    open_sets = baskets.select(F.array().cast("array<bigint>").alias("plans"), "later", F.lit(1).cast("long").alias("n"))
    levels = []
    while True:
        tried = open_sets.select("plans", "n", F.explode("later").alias("plan")).groupBy("plans", "plan").agg(F.sum("n").alias("users"))
        levels.append(materialize(tried.where(F.col("users") >= least), "bundles"))
        if levels[-1].isEmpty():
            break
        kept = levels[-1].groupBy("plans").agg(F.collect_list("plan").alias("kept"))
        grown = (
            open_sets.join(kept, "plans")
            .select("plans", "n", F.array_intersect("later", "kept").alias("later"))
            .select("plans", "n", "later", F.posexplode("later").alias("at", "plan"))
            .select(F.array_append("plans", F.col("plan")).alias("plans"), F.slice("later", F.col("at") + 2, F.size("later")).alias("later"), "n")
        )
        open_sets = materialize(grown.where("size(later) > 0").groupBy("plans", "later").agg(F.sum("n").alias("n")), "open-sets")
    single = levels[0].select("plan", (F.col("users") / buyers).alias("share"))
    found = reduce(DataFrame.union, levels[1:] or levels).where("size(plans) > 0").select(F.array_append("plans", F.col("plan")).alias("plans"), "users")
    by_chance = found.withColumn("plan", F.explode("plans")).join(single, "plan").groupBy("plans", "users").agg(F.product("share").alias("chance"))
    return by_chance.select("plans", "users", (F.col("users") / buyers / F.col("chance")).alias("lift"))
