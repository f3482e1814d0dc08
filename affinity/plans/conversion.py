"""The conversion-matrix job: how favorites of one category turn into purchases.

For users who favorited category A, how much did they go on to buy in
category B, relative to all scoped favorites? The job scopes favorites to the
core categories, counts favorites per user and category, counts conversions
per user and purchase category, turns each user's conversions into rounded
rates and sums the rates per category pair.

Everything stays one lazy Spark plan: the denominator is a scalar subquery,
the category filter reaches the Parquet scan and the catalog join is a
broadcast of a small dimension table when Spark's size estimate allows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conversion as conv


@dataclass(frozen=True)
class ConversionFrames:
    """The intermediate results of one conversion run, all lazy."""

    scoped_favorites: DataFrame
    favorite_counts: DataFrame
    conversion_counts: DataFrame
    total: Column
    user_rates: DataFrame
    matrix: DataFrame


def conversion_frames(
    plans: DataFrame,
    favorites: DataFrame,
    purchases: DataFrame,
    categories: Sequence[str] = conv.CORE_CATEGORIES,
    product_key: str = "plan_id",
    denominator: str = "favorites",
    rounding: str = "binary",
) -> ConversionFrames:
    """Build every stage of the conversion job for the given options.

    ``product_key`` picks the catalog column favorites are matched on,
    ``denominator`` is ``favorites``, ``groups`` or ``one`` and ``rounding``
    is ``binary``, ``exact`` or ``none``.
    """
    scoped = conv.scope_favorites(favorites, plans, categories, product_key)
    fav_counts = conv.favorite_counts(scoped)
    conv_counts = conv.conversion_counts(purchases, scoped, conv.scope_keys(plans, categories, product_key))
    total = conv.denominator(scoped, fav_counts, denominator)
    rates = conv.user_rates(fav_counts, conv_counts, total, rounding)
    matrix = conv.rate_matrix(rates)
    return ConversionFrames(scoped, fav_counts, conv_counts, total, rates, matrix)


def category_conversion(
    plans: DataFrame,
    favorites: DataFrame,
    purchases: DataFrame,
    categories: Sequence[str] = conv.CORE_CATEGORIES,
    product_key: str = "plan_id",
    denominator: str = "favorites",
    rounding: str = "binary",
) -> DataFrame:
    """The conversion matrix: ``favorite_category_id, purchase_category_id, total_rate``.

    One row per category pair present among the user rates. Cells are sums
    of per-user rates, not probabilities; purchase category 0 stands for no
    conversion or a blank category. A non-blank purchase category that is not
    an integer fails the job.
    """
    frames = conversion_frames(plans, favorites, purchases, categories, product_key, denominator, rounding)
    return frames.matrix.select("favorite_category_id", "purchase_category_id", "total_rate")


def category_conversion_from_catalog(
    spark: SparkSession,
    plans_table: str = "plans",
    favorites_table: str = "favorites",
    purchases_table: str = "purchases",
    categories: Sequence[str] = conv.CORE_CATEGORIES,
    product_key: str = "plan_id",
    denominator: str = "favorites",
    rounding: str = "binary",
) -> DataFrame:
    """Run the conversion matrix over three named catalog tables.

    Only the columns the job needs are read from each table.
    """
    plans = spark.table(plans_table).select("plan_id", "product_id", "category_id", "category_name")
    favorites = spark.table(favorites_table).select("fav_id", "user_id", "plan_id", "ts")
    purchases = spark.table(purchases_table).select("order_id", "user_id", "plan_id", "category_id", "ts")
    return category_conversion(plans, favorites, purchases, categories, product_key, denominator, rounding)


def public_user_rates(frames: ConversionFrames) -> DataFrame:
    """User rates with the public columns only."""
    return frames.user_rates.select("user_id", "favorite_category_id", "purchase_category_id", "rate")


def ordered_preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order_by`` ascending, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
