"""Unbought wishes, bursts of activity, audiences and live counts; hand-made rows are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest

from affinity import jobs
from affinity.operators import demand
from affinity.plans import conversion_sql
from affinity.streaming import live_favorites as live

from .support import assert_same_rows, data_dir, duckdb_rows

FAVORITES = "fav_id long, user_id int, plan_id long, ts timestamp_ntz, dt string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(jobs.purchase_survival, conversion_sql.PURCHASE_SURVIVAL_SQL), (jobs.activity_bursts, conversion_sql.ACTIVITY_BURSTS_SQL)]
)
def test_jobs_equal_their_sql(spark, job, sql, scale):
    assert assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0


def test_survival_counts_open_wishes(spark):
    at = datetime(2025, 1, 1)
    plans = spark.createDataFrame([(1, 1, "a", 10, "意外保险")], "plan_id long, product_id long, name string, category_id int, category_name string")
    favorites = spark.createDataFrame([(u, u, 1, at + timedelta(days=d), "") for u, d in ((1, 0), (2, 0), (3, 0), (4, 8))], FAVORITES)
    orders = [(1, "1", "1", "", at + timedelta(days=2, hours=23)), (2, "2", "1", "", at + timedelta(days=5)), (3, "9", "9", "", at + timedelta(days=10))]
    purchases = spark.createDataFrame(orders, "order_id long, user_id string, plan_id string, category_id string, ts timestamp_ntz")
    # Days: bought 2 and 5, open 10 and 2.
    assert [tuple(r) for r in demand.purchase_survival(plans, favorites, purchases).orderBy("day").collect()] == [(10, 2, 4, 1, 0.75), (10, 5, 2, 1, 0.375)]


def test_a_pause_of_exactly_the_limit_does_not_end_a_burst(spark):
    at, hour, tick = datetime(2025, 1, 31, 5), timedelta(hours=12), timedelta(microseconds=1)
    times = [at, at + hour, at + 2 * hour, at + 3 * hour + tick, at + 3 * hour + tick]
    rows = spark.createDataFrame([(i, 7, i % 2 or None, t, "") for i, t in enumerate([*times, times[0]])], FAVORITES)
    got = [tuple(r) for r in demand.activity_bursts(rows.union(rows), min_favorites=2).orderBy("started").collect()]
    assert got == [(7, times[0], times[2], 4, 1), (7, times[3], times[3], 2, 1)]


def test_only_slots_of_long_bursts_are_looked_at_closely(spark, monkeypatch):
    kept, write = {}, demand.materialize
    monkeypatch.setattr(demand, "materialize", lambda df, label: kept.setdefault(label, write(df, label)))
    at, hour = datetime(2025, 1, 31, 5), timedelta(hours=1)
    long = [(i, 7, i % 3 or None, at + 3 * i * hour, "") for i in range(5)]
    twice = [(10 + i, 8, 1, at + i * hour, "") for i in range(3)] * 2
    alone = [(20 + i, 9, 1, at + 48 * i * hour, "") for i in range(6)]
    unknown = [(30 + i, None, 1, at, "") for i in range(5)] + [(40 + i, 6, 1, None, "") for i in range(5)]
    rows = spark.createDataFrame([*long, *twice, *alone, *unknown], FAVORITES)
    assert [tuple(r) for r in demand.activity_bursts(rows).collect()] == [(7, at, at + 12 * hour, 5, 2)]
    assert {r.user_id for r in kept["busy-slots"].collect()} == {7, 8}


def test_no_favorites_have_no_bursts(spark):
    assert demand.activity_bursts(spark.createDataFrame([], FAVORITES)).isEmpty()


@pytest.mark.parametrize("first, last", [(date(2025, 7, 1), date(2025, 9, 30)), (date(2025, 1, 1), date(2025, 12, 31)), (date(2025, 3, 3), date(2025, 3, 3))])
def test_audiences_are_close_to_the_exact_count(spark, first, last):
    folder = data_dir("sf0.1")
    exact = f"""SELECT plan_id, count(DISTINCT user_id) FROM favorites WHERE plan_id IS NOT NULL AND user_id IS NOT NULL
                AND CAST(ts AS DATE) BETWEEN '{first}' AND '{last}' GROUP BY plan_id"""
    want = dict(duckdb_rows(exact, folder)[1])
    got = {r.plan_id: r.users for r in jobs.audience_size(spark, folder, first, last).collect()}
    assert got.keys() == want.keys() and all(abs(got[p] - n) <= max(2, 0.1 * n) for p, n in want.items())


def test_live_counts_take_late_favorites_up_to_the_limit_and_drop_old_state(spark, tmp_path):
    made = datetime(2025, 3, 1, 10, 0)
    day = lambda n: str(date(2025, 3, 1) + timedelta(days=n))
    drops = [
        [(1, 1, 5, made, day(0)), (1, 1, 5, made, day(0)), (2, None, 5, made + timedelta(minutes=59), day(0)), (3, 1, None, made, day(0))],
        [(4, 1, 5, made, day(7)), (5, 1, 5, made + timedelta(hours=1), day(7))],
        [(6, 1, 5, made, day(8)), (7, 1, 5, None, day(8)), (8, 1, 6, made + timedelta(days=8), day(8))],
        [(1, 1, 5, made, day(0))],  # the first file once more
    ]

    def run():
        stream = spark.readStream.schema(FAVORITES).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
        query = live.start_live_favorites(stream, f"{tmp_path}/out", f"{tmp_path}/ck")
        query.awaitTermination()
        return query

    for rows in drops:
        spark.createDataFrame(rows, FAVORITES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        query = run()
    got = {tuple(r) for r in live.current_favorites(spark, f"{tmp_path}/out").collect()}
    assert got == {(5, made, 3), (5, made + timedelta(hours=1), 1), (6, made + timedelta(days=8), 1)}
    assert all(s["numRowsTotal"] <= 3 for s in query.recentProgress[-1]["stateOperators"])
