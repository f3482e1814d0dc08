"""How likely users are to buy the plans they favorited."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .conversion import parse_purchases, scope_favorites
from .shopping import microseconds

_DAY = 86_400_000_000
_HISTORY = ("idle", "age", "favorites", "user_favorites", "user_orders", "plan_favorites", "plan_orders")


def open_wishes(plans: DataFrame, favorites: DataFrame, purchases: DataFrame, at: datetime) -> DataFrame:
    """Each user's favorited plans not bought before ``at``, with the history known by then.

    Days since the latest (``idle``) and first favorite (``age``), and the numbers
    of favorites and orders of the pair, the user and the plan. Events without
    a time are ignored.
    """
    before = F.col("ts") < F.lit(at).cast("timestamp_ntz")
    days = lambda ts: (microseconds(F.lit(at).cast("timestamp_ntz")) - microseconds(ts)) / _DAY
    wishes = scope_favorites(favorites, plans).where(before & F.col("user_id").isNotNull()).groupBy("user_id", "plan_id").agg(
        days(F.max("ts")).alias("idle"), days(F.min("ts")).alias("age"), F.count("*").alias("favorites")
    )
    orders = parse_purchases(purchases).where(before & F.col("user_id").isNotNull() & F.col("plan_id").isNotNull())
    orders = orders.groupBy("user_id", "plan_id").agg(F.count("*").alias("orders"))
    found = wishes.join(orders, ["user_id", "plan_id"], "left_anti")
    for key, name in (("user_id", "user"), ("plan_id", "plan")):
        liked = wishes.groupBy(key).agg(F.sum("favorites").alias(f"{name}_favorites"))
        bought = orders.groupBy(key).agg(F.sum("orders").alias(f"{name}_orders"))
        found = found.join(liked, key).join(bought, key, "left")
    return found.fillna(0, ["user_orders", "plan_orders"])


def _features(wishes: DataFrame) -> DataFrame:
    """Histories on a log scale, with squares for the two waiting times: interest fades fast, then slowly."""
    logs = wishes.select("*", *[F.log1p(c).alias(f"log_{c}") for c in _HISTORY])
    logs = logs.withColumns({f"square_{c}": F.col(f"log_{c}") ** 2 for c in ("idle", "age")})
    names = [c for c in logs.columns if c.startswith(("log_", "square_"))]
    return VectorAssembler(inputCols=names, outputCol="features").transform(logs)


def purchase_propensity(
    plans: DataFrame, favorites: DataFrame, purchases: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=30)
) -> DataFrame:
    """Probability that each open wish at ``cutoff`` is bought within ``horizon``.

    A logistic regression learns from the wishes that were open one horizon
    earlier and from what was bought since, so no event from ``cutoff`` on plays a
    part. Without such wishes nothing can be learned, and all probabilities are
    0. They are rounded to six digits, so that reruns agree.
    """
    start = cutoff - horizon
    since = F.col("ts").between(F.lit(start).cast("timestamp_ntz"), F.lit(cutoff - timedelta(microseconds=1)).cast("timestamp_ntz"))
    bought = parse_purchases(purchases).where(since).select("user_id", "plan_id").distinct().withColumn("label", F.lit(1.0))
    past = open_wishes(plans, favorites, purchases, start).join(bought, ["user_id", "plan_id"], "left").fillna(0.0, ["label"])
    past = materialize(past, "past-wishes")
    now = open_wishes(plans, favorites, purchases, cutoff)
    if past.where("label = 1").isEmpty():
        return now.select("user_id", "plan_id", F.lit(0.0).alias("probability"))
    model = LogisticRegression(maxIter=60, regParam=1e-4).fit(_features(past))
    scored = model.transform(_features(now))
    return scored.select("user_id", "plan_id", F.round(vector_to_array("probability")[1], 6).alias("probability"))
