"""SQL access to the conversion job: named views and session functions.

Analysts query the intermediate results by name. ``register_views`` exposes
scoped favorites, favorite counts, conversion counts and weighted purchases as
session views under a prefix; ``register_functions`` adds ``rate_up`` and
``int_or_zero``. ``user_rates_sql`` is the user-rate step written in SQL over
those views, and returns the same rows as the DataFrame job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sql import register_functions
from ..operators import interactions as inter
from .conversion import ConversionFrames

VIEW_NAMES = ("scoped_favorites", "favorite_counts", "conversion_counts", "weighted_purchases")


def register_views(
    spark: SparkSession, frames: ConversionFrames, purchases: DataFrame, prefix: str = ""
) -> dict[str, str]:
    """Register the four conversion views; rerunning replaces them.

    Returns a map from view kind to the registered name.
    """
    weighted_purchases = inter.project_purchases(purchases).select(
        "source", "user_id", "plan_id", F.lit(inter.PURCHASE_WEIGHT).alias("rating")
    )
    views = {
        "scoped_favorites": frames.scoped_favorites,
        "favorite_counts": frames.favorite_counts,
        "conversion_counts": frames.conversion_counts,
        "weighted_purchases": weighted_purchases,
    }
    names = {}
    for kind, df in views.items():
        name = f"{prefix}{kind}"
        df.createOrReplaceTempView(name)
        names[kind] = name
    return names


def view_row_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """One row per view: ``view_name`` and its number of ``rows``."""
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        for name in names.values()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def user_rates_sql(spark: SparkSession, prefix: str = "") -> DataFrame:
    """User rates computed in SQL with ``rate_up`` and ``int_or_zero`` over the views."""
    register_functions(spark)
    return spark.sql(
        f"""
        SELECT f.user_id,
               f.favorite_category_id,
               int_or_zero(c.purchase_category) AS purchase_category_id,
               rate_up(c.n, (SELECT count(*) FROM {prefix}scoped_favorites)) AS rate
        FROM {prefix}favorite_counts f
        LEFT JOIN {prefix}conversion_counts c ON f.user_id = c.user_id
        """
    )
