"""Chances that favorited plans are bought."""

from datetime import datetime

import pytest

from affinity import jobs
from affinity.operators.propensity import purchase_propensity

from .support import data_dir, duckdb_rows

CUTOFF = datetime(2025, 10, 1)

# Open wishes at the cutoff, and whether each was bought in the 30 days after it.
OPEN_WISHES_SQL = """
WITH orders AS (
  SELECT TRY_CAST(trim(user_id, chr(32) || chr(9) || chr(10) || chr(12288)) AS INT) AS u,
         TRY_CAST(trim(plan_id, chr(32) || chr(9) || chr(10) || chr(12288)) AS BIGINT) AS p, ts
  FROM purchases WHERE ts IS NOT NULL
), wishes AS (
  SELECT DISTINCT user_id AS u, plan_id AS p FROM favorites JOIN plans USING (plan_id)
  WHERE ts < TIMESTAMP '2025-10-01' AND user_id IS NOT NULL
    AND category_name IN ('意外保险', '健康保险', '旅游保险', '人寿保险', '家财保险')
)
SELECT w.u, w.p, count(o.ts) > 0 AS bought FROM wishes w
LEFT JOIN orders o ON o.u = w.u AND o.p = w.p AND o.ts < TIMESTAMP '2025-10-31'
GROUP BY ALL HAVING min(o.ts) IS NULL OR min(o.ts) >= TIMESTAMP '2025-10-01'
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_likely_buyers_come_first(spark, scale):
    want = {(u, p): bought for u, p, bought in duckdb_rows(OPEN_WISHES_SQL, data_dir(scale))[1]}
    rows = jobs.purchase_propensity(spark, data_dir(scale)).collect()
    got = {(r.user_id, r.plan_id): r.probability for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want)
    assert all(0 <= p <= 1 for p in got.values())
    bought = sum(want.values())
    if bought >= 100:
        best = sorted(got, key=lambda k: (-got[k], k))[: len(got) // 10]
        caught, level = sum(want[k] for k in best) / bought, sum(got.values()) / bought
        assert caught >= 0.2 and 0.5 < level < 2, (caught, level)


def test_later_events_have_no_influence(spark):
    plans, favorites, purchases = (spark.read.parquet(f"{data_dir('sf0.01')}/{n}.parquet") for n in ("plans", "favorites", "purchases"))
    known = [t.where("ts < timestamp_ntz '2025-10-01'") for t in (favorites, purchases)]
    rows = lambda *tables: sorted(map(tuple, purchase_propensity(plans, *tables, CUTOFF).collect()))
    assert rows(favorites, purchases) == rows(*known)


def test_without_history_nothing_is_likely(spark):
    plans, favorites, purchases = (spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in ("plans", "favorites", "purchases"))
    got = purchase_propensity(plans, favorites, purchases.where("false"), CUTOFF)
    assert got.where("probability > 0").isEmpty() and not got.isEmpty()
