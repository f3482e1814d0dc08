"""Implicit ratings from favorites and purchases, for the recommender.

A favorite of an in-scope plan and any purchase each become one rating of a
constant weight: favorites 0.1 and purchases 0.01 by default. Repeated events
stay separate ratings; nothing is summed or de-duplicated. Ids are carried as
text until the last step, where junk fails the job rather than vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank_or_null, parse_int_strict

FAVORITE_WEIGHT = 0.1
PURCHASE_WEIGHT = 0.01


def project_favorites(favorites: DataFrame) -> DataFrame:
    """Favorites in the common event shape: ``source, user_id, plan_id, ts`` with text ids."""
    return favorites.select(
        F.lit("favorite").alias("source"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("plan_id").cast("string").alias("plan_id"),
        F.col("ts"),
    )


def project_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases in the common event shape; their id text is kept unchanged."""
    return purchases.select(
        F.lit("purchase").alias("source"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("plan_id").cast("string").alias("plan_id"),
        F.col("ts"),
    )


def event_projection(favorites: DataFrame, purchases: DataFrame) -> DataFrame:
    """All favorites and purchases in one shape, repeats kept, no scoping."""
    return project_favorites(favorites).unionByName(project_purchases(purchases))


def weighted_events(
    scoped_favorites: DataFrame,
    purchases: DataFrame,
    favorite_weight: float = FAVORITE_WEIGHT,
    purchase_weight: float = PURCHASE_WEIGHT,
) -> DataFrame:
    """Scoped favorites and all purchases, each with a constant ``rating``.

    The scope applies to favorites only: every purchase is a rating.
    """
    fav = project_favorites(scoped_favorites).select(
        "source", "user_id", "plan_id", F.lit(float(favorite_weight)).cast("double").alias("rating")
    )
    pur = project_purchases(purchases).select(
        "source", "user_id", "plan_id", F.lit(float(purchase_weight)).cast("double").alias("rating")
    )
    return fav.unionByName(pur)


def interactions(weighted: DataFrame) -> DataFrame:
    """The raw interaction list ``user_id, plan_id, rating`` (text ids), repeats kept."""
    return weighted.select("user_id", "plan_id", "rating")


def drop_blank_ids(df: DataFrame, columns: tuple[str, ...] = ("user_id", "plan_id")) -> DataFrame:
    """Rows whose id columns are all non-NULL and not blank; junk text stays."""
    keep = None
    for c in columns:
        ok = ~is_blank_or_null(F.col(c))
        keep = ok if keep is None else keep & ok
    return df.where(keep)


def to_ratings(valid: DataFrame) -> DataFrame:
    """Typed ratings ``user_id INT, plan_id INT, rating DOUBLE``.

    Ids are read as decimal integers (white space around them ignored, sign
    and leading zeros allowed). Text that does not parse, or that falls
    outside the 32-bit range the recommender needs, fails the job.
    """
    return valid.select(
        parse_int_strict("user_id", "int", "user id").alias("user_id"),
        parse_int_strict("plan_id", "int", "plan id").alias("plan_id"),
        F.col("rating").cast("double").alias("rating"),
    )


def purchased_plans(purchases: DataFrame) -> DataFrame:
    """``user_id INT, plan_id INT`` of each purchase, repeats kept; blank ids are dropped, junk fails the job."""
    return drop_blank_ids(purchases).select(
        parse_int_strict("user_id", "int", "user id").alias("user_id"),
        parse_int_strict("plan_id", "int", "plan id").alias("plan_id"),
    )


def purchase_history(purchases: DataFrame) -> DataFrame:
    """Every plan each user bought: ``user_id, plans`` ascending, repeats kept.

    Only purchases with non-blank user and plan ids count; those ids must
    parse, or the job fails. The list is built from per-(user, plan) counts,
    so the rows that reach one user's group are bounded by the number of
    distinct plans, however many purchases the user made; each plan is then
    repeated as often as it was bought.
    """
    per_plan = purchased_plans(purchases).groupBy("user_id", "plan_id").agg(F.count(F.lit(1)).cast("int").alias("times"))
    return per_plan.groupBy("user_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("plan_id", "times"))),
                lambda x: F.array_repeat(x["plan_id"], x["times"]),
            )
        ).alias("plans")
    )
