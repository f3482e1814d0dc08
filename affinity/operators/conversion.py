"""Favorite-to-purchase conversion: scoping, pairing, counting and rates.

Inputs are the catalog of plans, the favorites log and the purchase log:

* ``plans(plan_id, product_id, name, category_id, category_name)``
* ``favorites(fav_id, user_id INT, plan_id BIGINT, ts, ...)``
* ``purchases(order_id, user_id STRING, plan_id STRING, category_id STRING, ts, ...)``

A purchase converts a favorite when the same user bought the same plan strictly
later than the favorite. Every earlier favorite counts, so a purchase preceded
by three favorites of its plan is three conversions, and repeated rows count
each time. Purchases carry their ids as text; text that is not a decimal
integer matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rates import rate, rate_thousandths
from ..functions.text import category_or_zero, parse_int_or_null

# Parent category names of the five core insurance lines, as the catalog
# spells them: accident, health, travel, life and home insurance.
CORE_CATEGORIES = ("意外保险", "健康保险", "旅游保险", "人寿保险", "家财保险")

DENOMINATORS = ("favorites", "groups", "one")


def scope_products(plans: DataFrame, categories: Sequence[str] = CORE_CATEGORIES) -> DataFrame:
    """Plans whose parent category name is exactly one of ``categories``.

    No trimming or normalization: a name with a trailing space, or a NULL
    name, is out of scope. The filter reaches the Parquet scan.
    """
    return plans.where(F.col("category_name").isin(list(categories)))


def scope_favorites(
    favorites: DataFrame,
    plans: DataFrame,
    categories: Sequence[str] = CORE_CATEGORIES,
    product_key: str = "plan_id",
) -> DataFrame:
    """Favorites of in-scope plans, each with its plan's parent category.

    ``product_key`` names the catalog column that the favorite's plan id must
    equal: ``plan_id`` (default) or ``product_id``, which matches a favorite
    of a product's lead plan once per in-scope plan of that product. Unknown
    and out-of-scope plans drop out; NULL user or time rows stay.

    The catalog side is a small dimension table; Spark broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    if product_key not in ("plan_id", "product_id"):
        raise ValueError(f"product_key must be 'plan_id' or 'product_id', not {product_key!r}")
    scope = scope_products(plans, categories).select(
        F.col(product_key).alias("scope_key"), F.col("category_id").alias("scope_category_id")
    )
    return favorites.join(scope, favorites["plan_id"] == scope["scope_key"], "inner").select(
        favorites["fav_id"],
        favorites["user_id"],
        favorites["plan_id"],
        favorites["ts"],
        F.col("scope_category_id").alias("category_id"),
    )


def parse_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with user and plan ids read from their text.

    ``user_id`` becomes INT and ``plan_id`` BIGINT; NULL, blank or unreadable
    text becomes NULL. The raw category text is kept as ``purchase_category``.
    """
    return purchases.select(
        F.col("order_id"),
        parse_int_or_null("user_id", "int").alias("user_id"),
        parse_int_or_null("plan_id", "bigint").alias("plan_id"),
        F.col("category_id").alias("purchase_category"),
        F.col("ts"),
    )


def scope_keys(plans: DataFrame, categories: Sequence[str] = CORE_CATEGORIES, product_key: str = "plan_id") -> DataFrame:
    """The plan ids a scoped favorite can carry: ``product_key`` of in-scope plans."""
    return scope_products(plans, categories).select(F.col(product_key).alias("scoped_plan_id"))


def _matchable_purchases(purchases: DataFrame, scoped: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Parsed purchases that could match a scoped favorite at all.

    Drops rows with a NULL id or time, and purchases of plans outside the
    scope. ``keys`` (``scoped_plan_id``, from ``scope_keys``) comes from the
    catalog, a small dimension table that Spark broadcasts, so the big
    purchase table is cut down before the shuffle on user and plan. Without
    ``keys`` the distinct plan ids of the scoped favorites serve, with the
    same result.
    """
    parsed = parse_purchases(purchases).where(
        F.col("user_id").isNotNull() & F.col("plan_id").isNotNull() & F.col("ts").isNotNull()
    )
    if keys is None:
        keys = scoped.select(F.col("plan_id").alias("scoped_plan_id"))
    keys = keys.distinct()
    return parsed.join(keys, parsed["plan_id"] == keys["scoped_plan_id"], "left_semi")


def purchases_after_favorite(purchases: DataFrame, scoped: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per (purchase, earlier scoped favorite) of the same user and plan.

    Equal or NULL times never match and there is no time limit. Columns:
    ``user_id``, ``plan_id`` (the favorite's), ``purchase_category`` (raw
    text), ``purchase_ts``, ``favorite_ts``.

    This lists every pair, so its size is the product of the two sides per
    user and plan. Counting conversions does not need the pairs; see
    ``conversion_counts``.
    """
    p = _matchable_purchases(purchases, scoped, keys).select(
        F.col("user_id").alias("p_user"),
        F.col("plan_id").alias("p_plan"),
        "purchase_category",
        F.col("ts").alias("purchase_ts"),
    )
    f = scoped.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("user_id").alias("f_user"), F.col("plan_id").alias("f_plan"), F.col("ts").alias("favorite_ts")
    )
    cond = (
        (F.col("p_user") == F.col("f_user"))
        & (F.col("p_plan") == F.col("f_plan"))
        & (F.col("purchase_ts") > F.col("favorite_ts"))
    )
    return p.join(f, cond, "inner").select(
        F.col("f_user").alias("user_id"),
        F.col("f_plan").alias("plan_id"),
        "purchase_category",
        "purchase_ts",
        "favorite_ts",
    )


def _minute(ts: Column) -> Column:
    """Minutes since 1970 of a time without zone, whatever the session's time zone."""
    return F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def count_earlier_favorites(favorite_events: DataFrame, purchase_events: DataFrame) -> DataFrame:
    """Per (user, raw purchase category): purchases times earlier favorites.

    ``favorite_events`` has ``user_id, plan_id, ts``; ``purchase_events`` has
    ``user_id, plan_id, ts, purchase_category``. Either may have ``n``, the
    number of equal events a row stands for. Rows with NULL keys or times
    must already be gone. The result is what counting the rows of the
    purchase-after-favorite pairing would give, without building the pairs.

    Method: time is split into minutes, and a purchase's matches into those of
    earlier minutes and those of its own.

    1. Events are counted per (user, plan, minute), before the shuffle where
       possible. A running sum over these rows in minute order, purchases
       before favorites, gives each purchase the favorites of earlier minutes.
    2. Few minutes hold both a favorite and a purchase of the same user and
       plan. Only their events are sorted by time, for a running count within
       the minute; purchases come before favorites of the same instant.

    Single events are keyed by (user, plan, minute), so a very popular user
    and plan is spread over many tasks; the running sum sees one row per
    (user, plan, minute, category), bounded by the minutes of history.
    """
    minute = ["user_id", "plan_id", "minute"]

    def side(events: DataFrame, category: Column, kind: int) -> DataFrame:
        n = F.col("n") if "n" in events.columns else F.lit(1)
        # A minute that cannot be NULL gets no filter of its own in the joins, so the uses below share one shuffle.
        at = F.coalesce(_minute(F.col("ts")), F.lit(0).cast("long"))
        return events.select(
            "user_id", "plan_id", at.alias("minute"), "ts",
            category.alias("purchase_category"), F.lit(kind).alias("kind"), n.cast("long").alias("n"),
        )

    def pairs(events: DataFrame, partition: list[str], time: str) -> DataFrame:
        """Each purchase row's number of favorites before it in its partition, times its own number."""
        before = Window.partitionBy(*partition).orderBy(time, "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        earlier = F.sum(F.when(F.col("kind") == 1, F.col("n")).otherwise(0)).over(before)
        counted = events.withColumn("earlier", earlier).where("kind = 0 AND earlier > 0")
        return counted.select("user_id", "purchase_category", (F.col("n") * F.col("earlier")).alias("pairs"))

    favorites = side(favorite_events, F.lit(None).cast("string"), 1)
    purchases = side(purchase_events, F.col("purchase_category"), 0)
    by_minute = favorites.unionByName(purchases).groupBy(*minute, "purchase_category", "kind").agg(F.sum("n").alias("n"))

    def sharing(events: DataFrame, others: DataFrame) -> DataFrame:
        return events.join(others.select(*minute).hint("shuffle_hash"), minute, "left_semi")

    shared = sharing(favorites, purchases).unionByName(sharing(purchases, favorites))
    instants = shared.groupBy(*minute, "ts", "purchase_category", "kind").agg(F.sum("n").alias("n"))
    return (
        pairs(by_minute, ["user_id", "plan_id"], "minute")
        .unionByName(pairs(instants, minute, "ts"))
        .groupBy("user_id", "purchase_category")
        .agg(F.sum("pairs").cast("long").alias("n"))
    )


def conversion_counts(purchases: DataFrame, scoped: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Conversions per user and raw purchase category text.

    ``'3'``, ``'03'``, ``' '`` and ``''`` are separate groups and NULL is its
    own. ``n`` equals the number of purchase-after-favorite pairs of the group.
    ``keys`` is an optional ``scope_keys`` frame that prunes purchases early.
    """
    p = _matchable_purchases(purchases, scoped, keys).select("user_id", "plan_id", "ts", "purchase_category")
    f = scoped.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "plan_id", "ts")
    # Most favorites are never followed by a purchase. They leave here, unsorted:
    # the hash table holds one row per user and plan bought, and favorites stream past it.
    last = p.groupBy("user_id", "plan_id").agg(F.max("ts").alias("last_purchase")).hint("shuffle_hash")
    followed = f.join(last, ["user_id", "plan_id"]).where(F.col("ts") < F.col("last_purchase")).drop("last_purchase")
    return count_earlier_favorites(followed, p)


def favorite_counts(scoped: DataFrame) -> DataFrame:
    """Scoped favorites per user and parent category; NULLs form their own groups."""
    return scoped.groupBy("user_id", F.col("category_id").alias("favorite_category_id")).agg(
        F.count(F.lit(1)).alias("n")
    )


def total_favorites(scoped: DataFrame) -> DataFrame:
    """One row: the number of scoped favorite rows (0 when there are none)."""
    return scoped.agg(F.count(F.lit(1)).alias("total"))


def total_favorite_groups(counts: DataFrame) -> DataFrame:
    """One row: the number of distinct (user, category) favorite groups."""
    return counts.agg(F.count(F.lit(1)).alias("total"))


def denominator(scoped: DataFrame, counts: DataFrame, kind: str = "favorites") -> Column:
    """The rate denominator as a scalar column.

    ``favorites`` counts scoped favorite rows, ``groups`` counts favorite
    groups and ``one`` is the constant 1, which makes each rate the count
    itself. The first two are scalar subqueries: Spark computes the single
    value once and inlines it, with no join and no trip through Python.
    """
    if kind == "favorites":
        # A plain count reads one column and shuffles one number per task.
        return total_favorites(scoped).scalar()
    if kind == "groups":
        return total_favorite_groups(counts).scalar()
    if kind == "one":
        return F.lit(1).cast("long")
    raise ValueError(f"unknown denominator {kind!r}; expected one of {DENOMINATORS}")


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """``df`` with the single value of the one-row ``total`` on every row."""
    return df.withColumn("total", total.select("total").scalar())


def user_rates(
    favorite_counts_df: DataFrame,
    conversion_counts_df: DataFrame,
    total: Column,
    rounding: str = "binary",
) -> DataFrame:
    """Per user's favorite category, the rate into each category bought later.

    Favorite and conversion groups are matched on the user only, so every
    favorite category of a user pairs with every converted category. A user
    with no conversion, or a NULL user, gets one row with purchase category 0
    and rate 0.0. Category text becomes an integer (blank gives 0; other
    non-integer text fails the query). Rounded modes also return
    ``rate_milli``, the rate in whole thousandths.
    """
    conv = conversion_counts_df.select(
        F.col("user_id").alias("conv_user_id"), "purchase_category", F.col("n").alias("conversions")
    )
    joined = favorite_counts_df.join(
        conv, favorite_counts_df["user_id"] == conv["conv_user_id"], "left"
    )
    cols = [
        favorite_counts_df["user_id"],
        F.col("favorite_category_id"),
        category_or_zero(F.col("purchase_category")).alias("purchase_category_id"),
        rate(F.col("conversions"), total, rounding).alias("rate"),
    ]
    if rounding != "none":
        cols.append(rate_thousandths(F.col("conversions"), total, rounding).alias("rate_milli"))
    return joined.select(*cols)


def rate_matrix(rates: DataFrame) -> DataFrame:
    """Sum user rates per (favorite category, purchase category) cell.

    Rounded rates are added as integer thousandths and divided by 1000 once,
    so the cell value does not depend on the order of addition. ``users`` is
    the number of user rate rows in the cell.
    """
    if "rate_milli" in rates.columns:
        total_rate = (F.sum("rate_milli") / 1000.0).alias("total_rate")
    else:
        total_rate = F.sum("rate").alias("total_rate")
    return rates.groupBy("favorite_category_id", "purchase_category_id").agg(
        total_rate, F.count(F.lit(1)).alias("users")
    )


def plan_conversion(plans: DataFrame, favorites: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per in-scope plan: users who favorited it, those who bought it later, and their share.

    A user counts once per plan. A purchase counts if it is strictly later
    than one of the user's favorites of the plan, that is, if the last
    purchase is later than the first favorite. So each side shrinks to a row per
    user and plan before they meet. Plans without favorites have a NULL rate.
    """
    scope = scope_products(plans)
    keys = ["user_id", "plan_id"]
    fans = scope_favorites(favorites, plans).where("user_id IS NOT NULL").groupBy(*keys).agg(F.min("ts").alias("first_favorite"))
    buyers = parse_purchases(purchases).join(scope.select("plan_id"), "plan_id", "left_semi").groupBy(*keys).agg(F.max("ts").alias("last_purchase"))
    counts = (
        fans.join(buyers, keys, "left")
        .groupBy("plan_id")
        .agg(F.count("*").alias("favorited_users"), F.count_if(F.col("last_purchase") > F.col("first_favorite")).alias("converted_users"))
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return scope.join(counts, "plan_id", "left").select(
        "plan_id", "name", "category_id", zero("favorited_users"), zero("converted_users"),
        (F.col("converted_users") / F.col("favorited_users")).alias("conversion_rate"),
    )
