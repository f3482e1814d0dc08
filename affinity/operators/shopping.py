"""How shoppers move through the catalog: time from favorite to purchase, and plans liked together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .conversion import parse_purchases, scope_favorites, scope_products

_MINUTE = 60_000_000
_DAY = 1440 * _MINUTE
_PIECE = 64
_PAIRS_PER_TASK = 2_000_000


def microseconds(ts: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    minutes = F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * _MINUTE + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def purchase_delays(plans: DataFrame, favorites: DataFrame, purchases: DataFrame) -> DataFrame:
    """(order_id, category_id, delay) of each order that follows a favorite of its user and plan.

    ``delay`` is in microseconds since the latest favorite strictly before the
    order. Repeated orders count once. The search runs per user, plan and day;
    favorites of earlier days come from a table with one row per day.
    """
    fans = scope_favorites(favorites, plans).where("user_id IS NOT NULL AND ts IS NOT NULL")
    scope = scope_products(plans).select("plan_id", "category_id")
    orders = parse_purchases(purchases).where("user_id IS NOT NULL AND ts IS NOT NULL").join(scope, "plan_id")
    orders = orders.groupBy("order_id").agg(*[F.first(c).alias(c) for c in ("user_id", "plan_id", "ts", "category_id")])
    none = F.lit(None)
    events = (
        fans.select("user_id", "plan_id", microseconds(F.col("ts")).alias("at"), none.cast("long").alias("order_id"), none.cast("int").alias("category_id"))
        .distinct()
        .union(orders.select("user_id", "plan_id", microseconds(F.col("ts")), "order_id", F.col("category_id").cast("int")))
        .withColumn("day", F.floor(F.col("at") / _DAY))
        .withColumn("favorite_at", F.when(F.col("order_id").isNull(), F.col("at")))
    )
    keys = ["user_id", "plan_id"]
    # At the same instant orders come first, so their own moment's favorites do not count.
    in_day = Window.partitionBy(*keys, "day").orderBy("at", F.col("order_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = events.groupBy(*keys, "day").agg(F.max("favorite_at").alias("last")).select(*keys, "day", F.max("last").over(days_before).alias("earlier"))
    found = events.withColumn("same_day", F.max("favorite_at").over(in_day)).where("order_id IS NOT NULL").join(by_day, [*keys, "day"])
    delay = F.col("at") - F.coalesce("same_day", "earlier")
    return found.select("order_id", "category_id", delay.alias("delay")).where("delay IS NOT NULL")


def exact_percentiles(values: DataFrame, group: str, value: str, percents: Sequence[int], bucket: int) -> DataFrame:
    """Per ``group``: ``rows`` and, as ``p<percent>``, the smallest value that so many percent do not exceed.

    Values are counted in buckets of width ``bucket``; only the bucket that holds
    a percentile is then put in order, so no task sorts a whole group.
    """
    tallies = materialize(values.groupBy(group, value).agg(F.count("*").alias("n")), "tallies")
    tallies = tallies.withColumn("bucket", F.floor(F.col(value) / bucket))
    whole = Window.partitionBy(group)
    upto = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = tallies.groupBy(group, "bucket").agg(F.sum("n").alias("n")).select(
        F.col(group).alias("_group"), F.col("bucket").alias("_bucket"), "n", F.sum("n").over(upto).alias("upto"), F.sum("n").over(whole).alias("rows")
    )
    place = F.call_function("div", F.col("rows") * F.col("percent") + 99, F.lit(100))
    wanted = (
        buckets.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
        .withColumn("place", place - (F.col("upto") - F.col("n")))
        .where("place BETWEEN 1 AND n")
        .drop("n", "upto")
    )
    in_bucket = Window.partitionBy(group, "bucket", "percent").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = (
        tallies.join(wanted, F.col(group).eqNullSafe(F.col("_group")) & (F.col("bucket") == F.col("_bucket")))
        .withColumn("reached", F.sum("n").over(in_bucket))
        .where("reached >= place")
    )
    return reached.groupBy(group).agg(
        F.first("rows").alias("rows"), *[F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}") for p in percents]
    )


def time_to_purchase(plans: DataFrame, favorites: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per parent category of the bought plan: orders after a favorite, and median and 90th percentile of their delay."""
    found = exact_percentiles(purchase_delays(plans, favorites, purchases), "category_id", "delay", (50, 90), _MINUTE)
    return found.select(
        "category_id", F.col("rows").alias("orders"),
        (F.col("p50") / 1e6).alias("median_seconds"), (F.col("p90") / 1e6).alias("p90_seconds"),
    )


def similar_plans(plans: DataFrame, favorites: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` plans most alike to each plan by the users who favorited both.

    Similarity is the share of common users among the users of either plan;
    ties go to the smaller plan id. Users with the same set of plans are
    counted as one set first. A set is at most the catalog's scope, and its
    pairs are added up before they are shuffled. They grow with the square of
    the set, so a large set is cut into pieces, each with the pairs of
    ``_PIECE`` of its plans, and there are as many tasks as the pairs need.
    """
    fans = scope_favorites(favorites, plans).where("user_id IS NOT NULL").select("user_id", "plan_id").distinct()
    sets = fans.groupBy("user_id").agg(F.array_sort(F.collect_list("plan_id")).alias("plans")).groupBy("plans").agg(F.count("*").alias("users"))
    sets = materialize(sets, "plan-sets")
    size = F.size("plans").cast("long")
    tasks = 1 + (sets.agg(F.sum(size * (size + 1))).first()[0] or 0) // (2 * _PAIRS_PER_TASK)
    pieces = (
        sets.select("plans", "users", F.explode(F.sequence(F.lit(1), F.size("plans"), F.lit(_PIECE))).alias("start"))
        .select(F.slice("plans", F.col("start"), F.size("plans")).alias("plans"), "users")
        .repartition(tasks, "plans")
    )
    # Each pair is counted once, smaller id first. A plan paired with itself gives the number of its users.
    pairs = (
        pieces.select("plans", "users", F.posexplode(F.slice("plans", 1, _PIECE)).alias("place", "plan_id"))
        .select("plan_id", F.explode(F.slice("plans", F.col("place") + 1, F.size("plans"))).alias("similar_plan_id"), "users")
        .groupBy("plan_id", "similar_plan_id")
        .agg(F.sum("users").alias("common_users"))
    )
    pairs = materialize(pairs, "plan-pairs")
    own = pairs.where("plan_id = similar_plan_id")
    once = pairs.where("plan_id < similar_plan_id")
    both_ways = once.union(once.select("similar_plan_id", "plan_id", "common_users"))
    either = F.col("fans") + F.col("similar_fans") - F.col("common_users")
    best = Window.partitionBy("plan_id").orderBy(F.desc("similarity"), "similar_plan_id")
    return (
        both_ways.join(own.select("plan_id", F.col("common_users").alias("fans")), "plan_id")
        .join(own.select("similar_plan_id", F.col("common_users").alias("similar_fans")), "similar_plan_id")
        .withColumn("similarity", F.col("common_users") / either)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("plan_id", "similar_plan_id", "common_users", "similarity", "rank")
    )
