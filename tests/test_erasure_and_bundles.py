"""Erased accounts and plans bought together; hand-made rows are made up for the tests."""

from collections import Counter, defaultdict

import pytest

from affinity import jobs
from affinity.operators import bundles, erasure

from .support import data_dir


def test_accounts_are_found_in_every_table(spark):
    tables = {
        "favorites": spark.createDataFrame([(1, 700), (2, 701), (3, None)], "fav_id long, user_id int"),
        "purchases": spark.createDataFrame([(1, " 0700"), (2, "70 0"), (3, None), (4, "700")], "order_id long, user_id string"),
        "favorite_export": spark.createDataFrame([('\ufeff"700",5,x',), ("700\r",), ("x700,5,",), ("701,700,",), ("",), (None,)], "value string"),
        "store_docs": spark.createDataFrame(
            [('{"userId": 700}',), ("{userId: '700'}",), ('{userId: "700", a: [1]}',), ('{"userId": {"$numberLong": "700"}}',),
             ('{"userId": 700',), ('{"a": {"userId": 700}}',), ('{"userId": 701}',), (None,)],
            "body string",
        ),
    }
    got = {n: [r._account for r in erasure.with_account(n, t).collect()] for n, t in tables.items()}
    assert got["favorites"] == [700, 701, None]
    assert got["purchases"] == [700, None, None, 700]
    assert got["favorite_export"] == [700, 700, None, 701, None, None]
    assert got["store_docs"] == [700, 700, 700, 700, None, None, 701, None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erasing_leaves_all_other_rows(spark, tmp_path, scale):
    read = lambda folder: {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in erasure.ACCOUNT_OF}
    before = read(data_dir(scale))
    accounts = before["favorites"].where("user_id % 50 = 0").select("user_id")
    report = erasure.erase_accounts(before, accounts, f"{tmp_path}/once").collect()
    listed = {r.user_id for r in accounts.collect()}
    after = read(f"{tmp_path}/once")
    want = Counter()
    for name, table in before.items():
        owned = erasure.with_account(name, table).collect()
        want.update((r._account, name) for r in owned if r._account in listed)
        assert Counter(str(r[:-1]) for r in map(tuple, owned) if r[-1] not in listed) == Counter(str(tuple(r)) for r in after[name].collect())
    assert {(r.user_id, r.table_name): r.erased for r in report} == want and len(report) == len(want) > 0
    assert erasure.erase_accounts(after, accounts, f"{tmp_path}/twice").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bundles_equal_a_plain_search(spark, scale):
    buyers = defaultdict(set)
    for r in erasure.with_account("purchases", spark.read.parquet(f"{data_dir(scale)}/purchases.parquet")).collect():
        if r._account is not None and (r.plan_id or "").strip(" \t\n\u3000").isdigit():
            buyers[int(r.plan_id.strip(" \t\n\u3000"))].add(r._account)
    everyone = len(set().union(*buyers.values()))
    enough = lambda users: len(users) >= 10 and len(users) * 1000 >= everyone
    want, open_sets = {}, [((p,), u) for p, u in buyers.items() if enough(u)]
    while open_sets:
        plans, users = open_sets.pop()
        if len(plans) > 1:
            lift = len(users) / everyone
            for p in plans:
                lift /= len(buyers[p]) / everyone
            want[plans] = (len(users), pytest.approx(lift))
        open_sets += [((*plans, p), users & u) for p, u in buyers.items() if p > plans[-1] and enough(users & u)]
    got = {tuple(r.plans): (r.users, r.lift) for r in jobs.plan_bundles(spark, data_dir(scale)).collect()}
    assert got == want and (got or scale == "odd")


def test_bundles_without_orders(spark):
    none = spark.createDataFrame([(1, " ", "5", "1", None)], "order_id long, user_id string, plan_id string, category_id string, ts timestamp_ntz")
    assert bundles.plan_bundles(none).count() == 0


def test_bundles_with_a_very_long_basket(spark):
    """Made up: user 0 bought 400 plans, 20 others bought plans 0 and 1, and each plan has 14 buyers of its own."""
    rows = [(0, p) for p in range(400)] + [(u, p) for u in range(1, 21) for p in (0, 1)] + [(100 + 400 * i + p, p) for i in range(14) for p in range(400)]
    orders = spark.createDataFrame([(i, str(u), str(p), "1", None) for i, (u, p) in enumerate(rows)], "order_id long, user_id string, plan_id string, category_id string, ts timestamp_ntz")
    assert [(r.plans, r.users) for r in bundles.plan_bundles(orders).collect()] == [([0, 1], 21)]
