"""Time to purchase, similar plans and the typed order table."""

import re
import uuid
from datetime import datetime, timedelta

import pytest

from affinity import jobs
from affinity.operators import shopping
from affinity.plans import conversion_sql, ingest_sql

from .support import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.time_to_purchase, conversion_sql.TIME_TO_PURCHASE_SQL),
        (jobs.similar_plans, conversion_sql.SIMILAR_PLANS_SQL),
        (jobs.clean_purchases, ingest_sql.CLEAN_PURCHASES_SQL),
    ],
)
def test_jobs_equal_their_sql(spark, job, sql, scale):
    assert assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0


def _liked_plans(spark):
    """Plans and favorites made up for the test: one plan out of scope, favorites repeated or without user or plan."""
    names = [(p, p, "a", 10, "意外保险") for p in (1, 2, 3)] + [(9, 9, "a", 11, "车险")]
    plans = spark.createDataFrame(names, "plan_id long, product_id long, name string, category_id int, category_name string")
    liked = [(1, 3), (1, 1), (1, 2), (2, 2), (2, 1), (2, 9), (3, 3), (3, 3), (None, 1), (3, None)]
    rows = [(i, u, p, None) for i, (u, p) in enumerate(liked)]
    return plans, spark.createDataFrame([*rows, rows[0]], "fav_id long, user_id int, plan_id long, ts timestamp_ntz")


_ALIKE = {(1, 2, 2, 1.0, 1), (1, 3, 1, 1 / 3, 2), (2, 1, 2, 1.0, 1), (2, 3, 1, 1 / 3, 2), (3, 1, 1, 1 / 3, 1), (3, 2, 1, 1 / 3, 2)}


def test_each_pair_of_plans_is_counted_in_one_direction(spark, monkeypatch):
    kept, write = {}, shopping.materialize
    monkeypatch.setattr(shopping, "materialize", lambda df, label: kept.setdefault(label, write(df, label)))
    plans, favorites = _liked_plans(spark)
    assert {tuple(r) for r in shopping.similar_plans(plans, favorites).collect()} == _ALIKE
    assert {tuple(r) for r in kept["plan-pairs"].collect()} == {(1, 1, 2), (2, 2, 2), (3, 3, 2), (1, 2, 2), (1, 3, 1), (2, 3, 1)}


def test_the_pairs_of_a_large_set_are_spread_over_tasks(spark, monkeypatch):
    read, write = {}, shopping.materialize

    def noted(df, label):
        read[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, label)

    monkeypatch.setattr(shopping, "materialize", noted)
    monkeypatch.setattr(shopping, "_PIECE", 2)
    monkeypatch.setattr(shopping, "_PAIRS_PER_TASK", 2)
    assert {tuple(r) for r in shopping.similar_plans(*_liked_plans(spark)).collect()} == _ALIKE
    # Sets of 3, 2 and 1 plans have 10 pairs.
    assert re.search(r"RepartitionByExpression \[plans#\d+\], 6", read["plan-pairs"])


def test_no_favorites_give_no_similar_plans(spark):
    plans, favorites = _liked_plans(spark)
    assert shopping.similar_plans(plans, favorites.limit(0)).isEmpty()


def test_delay_since_the_latest_earlier_favorite(spark):
    at = datetime(2025, 3, 30, 1, 0)
    plans = spark.createDataFrame([(1, 1, "a", 10, "意外保险")], "plan_id long, product_id long, name string, category_id int, category_name string")
    liked = [at - timedelta(days=3), at, at + timedelta(seconds=5), None]
    favorites = spark.createDataFrame([(i, 7, 1, t) for i, t in enumerate(liked)], "fav_id long, user_id int, plan_id long, ts timestamp_ntz")
    bought = {1: at, 2: at + timedelta(seconds=5), 3: at + timedelta(hours=30, microseconds=1), 4: at - timedelta(days=4), 5: None}
    rows = [(i, "7", "1", "3", t) for i, t in bought.items()]
    purchases = spark.createDataFrame([*rows, rows[0]], "order_id long, user_id string, plan_id string, category_id string, ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # where an hour of that night is missing
    try:
        found = {r.order_id: r.delay for r in shopping.purchase_delays(plans, favorites, purchases).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {1: 3 * 86_400_000_000, 2: 5_000_000, 3: (30 * 3600 - 5) * 1_000_000 + 1}


def test_percentiles_are_values_that_occur(spark):
    values = [(None, v) for v in range(1, 11)] + [(1, 5), (1, 5), (1, 900)]
    found = shopping.exact_percentiles(spark.createDataFrame(values, "g int, v long"), "g", "v", (50, 90), 3)
    assert {tuple(r) for r in found.collect()} == {(None, 10, 5, 9), (1, 3, 5, 900)}
