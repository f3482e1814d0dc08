"""Small hand-built shop tables with the cases that matter.

All rows are made up for the tests. ``day(d)`` is midnight on day ``d`` of
January 2024.
"""

from datetime import datetime

PLANS_SCHEMA = "plan_id BIGINT, product_id BIGINT, name STRING, category_id INT, category_name STRING"
FAVORITES_SCHEMA = "fav_id BIGINT, user_id INT, plan_id BIGINT, ts TIMESTAMP_NTZ, dt STRING"
PURCHASES_SCHEMA = (
    "order_id BIGINT, user_id STRING, plan_id STRING, category_id STRING, ts TIMESTAMP_NTZ, dt STRING"
)


def day(d):
    return None if d is None else datetime(2024, 1, d)


PLANS = [
    (1, 1, "trip basic", 10, "旅游保险"),
    (2, 1, "trip plus", 10, "旅游保险"),
    (3, 3, "accident", 20, "意外保险"),
    (4, 4, "life", 30, "人寿保险"),
    (5, 5, "motor", 90, "车险"),
    (6, 6, "health", 40, "健康保险"),
]

# (user, plan, day): why
FAVORITES = [
    (1, 1, 1),  # converts
    (1, 1, 2),  # repeat, so the purchase counts twice
    (1, 3, 1),  # never bought, still fills cell (20, 10)
    (2, 2, 5),  # same time as its purchase
    (2, 4, 5),  # after its purchase
    (3, 3, 3),  # converts with a blank category
    (3, 5, 3),  # out of scope
    (4, 4, None),  # a NULL time never converts
    (4, 99, 1),  # unknown plan
    (5, 1, 1),  # converts
    (5, 3, 1),  # converts too: a 2 x 2 fan-out
    (None, 1, 1),  # counts toward the total only
]

# (user, plan, category, day)
PURCHASES = [
    ("1", "1", "10", 3),  # matches two favorites
    ("2", "2", "10", 5),  # tie, no match
    ("2", "4", "30", 4),  # too early
    ("3", "3", " ", 4),  # blank category becomes 0
    ("3", "5", "90", 4),  # out of scope, still a rating
    ("4", "4", "30", 9),  # its favorite has no time
    ("5", "1", "10", 2),
    ("5", "3", "20", 2),
    ("6", None, "10", 2),  # dropped from ratings
]


def shop_frames(spark):
    plans = spark.createDataFrame(PLANS, PLANS_SCHEMA)
    favorites = spark.createDataFrame(
        [(100 + i, u, p, day(d), "2024-01-01") for i, (u, p, d) in enumerate(FAVORITES)], FAVORITES_SCHEMA
    )
    purchases = spark.createDataFrame(
        [(500 + i, u, p, c, day(d), "2024-01-01") for i, (u, p, c, d) in enumerate(PURCHASES)], PURCHASES_SCHEMA
    )
    return plans, favorites, purchases
