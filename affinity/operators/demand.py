"""What accounts do over time: wishes that stay unbought, bursts of activity, and audiences of plans."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .conversion import parse_purchases, scope_favorites, scope_keys
from .shopping import microseconds

_DAY = 86_400_000_000


def purchase_survival(plans: DataFrame, favorites: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per category and day, the share of favorited plans that are still not bought (Kaplan-Meier).

    A wish is a user's favorited plan and starts with its first favorite. It ends
    with the first later order, or stays open until the last event of the
    logs: open wishes count as unbought for as long as they were watched.
    ``day`` is the number of full days from start to end. There is a row for
    each day on which a wish of the category was bought.
    """
    keys = ["user_id", "plan_id"]
    wishes = scope_favorites(favorites, plans).where("user_id IS NOT NULL AND ts IS NOT NULL")
    wishes = wishes.groupBy(*keys).agg(F.min("ts").alias("since"), F.first("category_id").alias("category_id"))
    scope = scope_keys(plans).distinct()
    orders = parse_purchases(purchases).where("user_id IS NOT NULL AND ts IS NOT NULL").join(scope, F.col("plan_id") == F.col("scoped_plan_id"), "left_semi")
    orders = orders.select(F.col("user_id").alias("buyer"), F.col("plan_id").alias("bought_plan"), "ts").distinct()
    later = (F.col("user_id") == F.col("buyer")) & (F.col("plan_id") == F.col("bought_plan")) & (F.col("ts") > F.col("since"))
    ended = wishes.join(orders, later, "left").groupBy(*keys, "category_id", "since").agg(F.min("ts").alias("bought_at"))
    last = favorites.select("ts").union(purchases.select("ts")).agg(F.max("ts").alias("last")).scalar()
    length = F.floor((microseconds(F.coalesce("bought_at", last)) - microseconds(F.col("since"))) / _DAY).cast("int")
    # From here on there are only categories times days.
    days = ended.groupBy("category_id", length.alias("day")).agg(F.count("*").alias("ended"), F.count("bought_at").alias("bought"))
    by_day = Window.partitionBy("category_id").orderBy("day")
    longer = by_day.rowsBetween(0, Window.unboundedFollowing)
    at_risk = days.withColumn("at_risk", F.sum("ended").over(longer)).where("bought > 0")
    kept = F.product(1 - F.col("bought") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("category_id", "day", "at_risk", "bought", kept.alias("unbought"))


def activity_bursts(favorites: DataFrame, pause: timedelta = timedelta(hours=12), min_favorites: int = 5) -> DataFrame:
    """Stretches in which an account favorites at least ``min_favorites`` times, never pausing longer than ``pause``.

    Each favorite counts once, however often it was loaded; those without user
    or time are left out. Favorites in one slot of length ``pause`` always share a
    burst, so they are added up before an account's slots are put in order:
    even the busiest account has only a few slots a day. Only favorites in the
    slots of long enough bursts are then looked at one by one.
    """
    width = int(pause / timedelta(microseconds=1))
    slot = F.floor(microseconds(F.col("ts")) / width)
    events = favorites.where("user_id IS NOT NULL AND ts IS NOT NULL").select("fav_id", "user_id", "plan_id", "ts", slot.alias("slot"))
    slots = events.groupBy("user_id", "slot").agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("loaded"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    gap = microseconds(F.col("started")) - microseconds(F.lag("ended").over(in_order))
    starts = slots.withColumn("starts", (F.coalesce(gap, F.lit(width + 1)) > width).cast("int"))
    numbered = starts.select("user_id", "slot", "loaded", F.sum("starts").over(in_order).alias("burst"))
    # Favorites loaded twice count twice here, so this keeps every burst that is long enough, and a few others.
    loaded = F.sum("loaded").over(Window.partitionBy("user_id", "burst"))
    busy = numbered.withColumn("loaded", loaded).where(F.col("loaded") >= min_favorites).select("user_id", "slot", "burst")
    # Once written, its size is known, and the join moves all favorites only if there are very many bursts.
    busy = materialize(busy, "busy-slots")
    in_burst = events.join(busy, ["user_id", "slot"]).select("fav_id", "user_id", "plan_id", "ts", "burst").distinct()
    by_plan = in_burst.groupBy("user_id", "burst", "plan_id").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("favorites")
    )
    bursts = by_plan.groupBy("user_id", "burst").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("favorites").alias("favorites"), F.count("plan_id").alias("plans")
    )
    return bursts.where(F.col("favorites") >= min_favorites).drop("burst")


def daily_audiences(favorites: DataFrame, precision: int = 12) -> DataFrame:
    """(plan_id, day, audience): a sketch of the users who favorited a plan on a day.

    Sketches of any days and plans can be merged without counting a user
    twice. Their size is bounded, about 2 ** ``precision`` bytes.
    """
    known = favorites.where("user_id IS NOT NULL AND plan_id IS NOT NULL AND ts IS NOT NULL")
    return known.groupBy("plan_id", F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(precision)).alias("audience"))


def audience_size(audiences: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """About how many users favorited each plan from ``first_day`` to ``last_day``, from daily sketches alone."""
    days = audiences.where(F.col("day").between(first_day, last_day))
    return days.groupBy("plan_id").agg(F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("users"))
