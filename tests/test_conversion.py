"""The conversion job: hand fixture, reference SQL, properties and plan shape."""

import bisect
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity import jobs
from affinity.operators import conversion as conv
from affinity.plans import conversion as plan
from affinity.plans import conversion_sql as S

from .fixtures import shop_frames
from .support import assert_same_rows, data_dir

EXPECTED = {
    # (favorite, purchase): (binary, exact, literal)
    (10, 0): (0.0, 0.0, 0.0),
    (10, 10): (0.302, 0.3, 6.0),
    (10, 20): (0.101, 0.1, 1.0),
    (20, 0): (0.101, 0.1, 1.0),
    (20, 10): (0.302, 0.3, 6.0),
    (20, 20): (0.101, 0.1, 1.0),
    (30, 0): (0.0, 0.0, 0.0),
}


def _cells(df):
    return {(r.favorite_category_id, r.purchase_category_id): r.total_rate for r in df.collect()}


def test_hand_fixture_counts(spark):
    plans, favorites, purchases = shop_frames(spark)
    f = plan.conversion_frames(plans, favorites, purchases)
    assert f.scoped_favorites.count() == 10
    assert f.favorite_counts.count() == 9
    assert conv.purchases_after_favorite(purchases, f.scoped_favorites).count() == 5
    assert f.conversion_counts.count() == 4
    assert f.user_rates.count() == 11
    assert sorted(tuple(r) for r in f.conversion_counts.collect()) == [
        (1, "10", 2), (3, " ", 1), (5, "10", 1), (5, "20", 1)
    ]


@pytest.mark.parametrize("mode, column", [("binary", 0), ("exact", 1)])
def test_hand_fixture_matrix(spark, mode, column):
    plans, favorites, purchases = shop_frames(spark)
    got = _cells(plan.category_conversion(plans, favorites, purchases, rounding=mode))
    assert got == {k: v[column] for k, v in EXPECTED.items()}


def test_hand_fixture_literal(spark):
    plans, favorites, purchases = shop_frames(spark)
    got = _cells(plan.category_conversion(plans, favorites, purchases, product_key="product_id", denominator="one"))
    # Matching on product_id: plan 2 is not a lead plan, and each favorite of
    # plan 1 matches both plans of product 1, so user 1's purchase counts 4.
    assert got == {k: v[2] for k, v in EXPECTED.items()}


def test_empty_scope_gives_no_rows(spark):
    plans, favorites, purchases = shop_frames(spark)
    assert plan.category_conversion(plans, favorites, purchases, categories=["none"]).count() == 0


@pytest.mark.parametrize(
    "name, sql",
    [
        ("category_conversion", S.CATEGORY_CONVERSION_SQL),
        ("category_conversion_literal", S.CATEGORY_CONVERSION_LITERAL_SQL),
        ("category_conversion_exact", S.CATEGORY_CONVERSION_EXACT_SQL),
        ("category_conversion_unrounded", S.CATEGORY_CONVERSION_UNROUNDED_SQL),
        ("category_conversion_by_groups", S.CATEGORY_CONVERSION_BY_GROUPS_SQL),
        ("purchases_after_favorite", S.PURCHASES_AFTER_FAVORITE_SQL),
        ("conversion_counts", S.CONVERSION_COUNTS_SQL),
        ("user_category_rates", S.USER_CATEGORY_RATES_SQL),
        ("rate_matrix", S.RATE_MATRIX_SQL),
        ("rounded_rate", S.ROUNDED_RATE_SQL),
        ("table_preview", S.TABLE_PREVIEW_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, scale):
    assert_same_rows(getattr(jobs, name)(spark, data_dir(scale)), sql, data_dir(scale))


def _brute_force_counts(favs, purs):
    counts = Counter()
    for fu, fp, ft in favs:
        for pu, pp, pt, cat in purs:
            if fu == pu and fp == pp and pt > ft:
                counts[(pu, cat)] += 1
    return counts


times = st.integers(0, 6).map(lambda h: datetime(2025, 3, 1) + timedelta(minutes=37 * h))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 2), st.integers(1, 2), times), max_size=25),
    st.lists(st.tuples(st.integers(1, 2), st.integers(1, 2), times, st.sampled_from(["1", "01", " ", None])), max_size=25),
)
def test_pair_counting_equals_brute_force(spark, favs, purs):
    f = spark.createDataFrame(favs, "user_id int, plan_id bigint, ts timestamp_ntz")
    p = spark.createDataFrame(purs, "user_id int, plan_id bigint, ts timestamp_ntz, purchase_category string")
    got = {(r.user_id, r.purchase_category): r.n for r in conv.count_earlier_favorites(f, p).collect()}
    assert got == dict(_brute_force_counts(favs, purs))


def test_result_does_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    plans = spark.read.parquet(f"{folder}/plans.parquet")
    favorites = spark.read.parquet(f"{folder}/favorites.parquet")
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")
    base = _cells(plan.category_conversion(plans, favorites, purchases))
    seed = random.Random(7)
    shuffled = _cells(
        plan.category_conversion(
            plans.repartition(3), favorites.repartition(seed.randint(2, 13)), purchases.repartition(seed.randint(2, 13))
        )
    )
    assert base == shuffled


def test_plan_shape(spark):
    df = jobs.category_conversion(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [In(category_name" in physical or "category_name IN" in physical


def test_hot_user_and_plan_spread_over_many_hours(spark):
    # One made-up user and plan with thousands of events over several days,
    # plus ties at equal times: the count must equal the sorted-merge count.
    rng = random.Random(11)
    start = datetime(2025, 5, 1)
    fav_times = [start + timedelta(seconds=rng.randrange(0, 5 * 86400)) for _ in range(3000)]
    pur_times = [start + timedelta(seconds=rng.randrange(0, 5 * 86400)) for _ in range(1500)] + fav_times[:50]
    favs = [(7, 70, t) for t in fav_times]
    purs = [(7, 70, t, "3") for t in pur_times]
    ordered = sorted(fav_times)
    expected = sum(bisect.bisect_left(ordered, t) for t in pur_times)
    f = spark.createDataFrame(favs, "user_id int, plan_id bigint, ts timestamp_ntz")
    p = spark.createDataFrame(purs, "user_id int, plan_id bigint, ts timestamp_ntz, purchase_category string")
    got = [tuple(r) for r in conv.count_earlier_favorites(f, p).collect()]
    assert got == [(7, "3", expected)]


def test_counts_do_not_depend_on_the_session_time_zone(spark):
    """Samoa skipped 30 December 2011, but times without zone have no gaps."""
    events = spark.sql("SELECT 1 user_id, 7L plan_id, TIMESTAMP_NTZ'2011-12-30 10:00:00' ts")
    bought = spark.sql("SELECT 1 user_id, 7L plan_id, TIMESTAMP_NTZ'2011-12-31 10:00:00' ts, '3' purchase_category")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
        assert [tuple(r) for r in conv.count_earlier_favorites(events, bought).collect()] == [(1, "3", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_conversion(spark, scale):
    assert_same_rows(jobs.plan_conversion(spark, data_dir(scale)), S.PLAN_CONVERSION_SQL, data_dir(scale))


def test_favorites_without_a_later_purchase_are_not_sorted(spark, monkeypatch):
    plans, favorites, purchases = shop_frames(spark)
    counted, count = [], conv.count_earlier_favorites
    monkeypatch.setattr(conv, "count_earlier_favorites", lambda f, p: counted.append(f) or count(f, p))
    scoped = conv.scope_favorites(favorites, plans)
    conv.conversion_counts(purchases, scoped)
    pairs = conv.purchases_after_favorite(purchases, scoped).collect()
    assert {(r.user_id, r.plan_id, r.ts) for r in counted[0].collect()} == {(r.user_id, r.plan_id, r.favorite_ts) for r in pairs} != set()


def test_only_minutes_with_both_kinds_of_events_are_sorted_by_time(spark):
    plans, favorites, purchases = shop_frames(spark)
    counts = conv.conversion_counts(purchases, conv.scope_favorites(favorites, plans))
    steps = counts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_time = next(i for i, step in enumerate(steps) if "Window" in step and re.search(r"\bts#\d+ ASC", step))
    assert any("Join LeftSemi" in step and "minute#" in step for step in steps[by_time:])
