"""Reference SQL for the rating and interaction jobs, written for DuckDB.

Standalone queries over ``plans``, ``favorites`` and ``purchases`` stating
what the Spark jobs return; the tests compare both.
"""

from __future__ import annotations

from .conversion_sql import SCOPE_STEP, SCOPED_STEP, WHITESPACE_CLASS as _WS

_BLANK = f"regexp_full_match(@C@, '{_WS}*')"
_STRIP = f"regexp_replace(@C@, '\\A{_WS}+|{_WS}+\\z', '', 'g')"

_WEIGHTED = f"""
WITH {SCOPE_STEP.strip()},{SCOPED_STEP}, weighted AS (
  SELECT 'favorite' AS source, CAST(user_id AS VARCHAR) AS user_id, CAST(plan_id AS VARCHAR) AS plan_id,
         CAST(0.1 AS DOUBLE) AS rating
  FROM scoped
  UNION ALL
  SELECT 'purchase', user_id, plan_id, CAST(0.01 AS DOUBLE) FROM purchases
), valid AS (
  SELECT user_id, plan_id, rating FROM weighted
  WHERE user_id IS NOT NULL AND plan_id IS NOT NULL
    AND NOT {_BLANK.replace('@C@', 'user_id')} AND NOT {_BLANK.replace('@C@', 'plan_id')}
)"""

EVENT_PROJECTION_SQL = """
SELECT 'favorite' AS source, CAST(user_id AS VARCHAR) AS user_id, CAST(plan_id AS VARCHAR) AS plan_id, ts
FROM favorites
UNION ALL
SELECT 'purchase', user_id, plan_id, ts FROM purchases"""

WEIGHTED_EVENTS_SQL = _WEIGHTED + "\nSELECT * FROM weighted"

INTERACTION_UNION_SQL = _WEIGHTED + "\nSELECT user_id, plan_id, rating FROM weighted"

VALID_INTERACTIONS_SQL = _WEIGHTED + "\nSELECT * FROM valid"

TYPED_RATINGS_SQL = (
    _WEIGHTED
    + f"""
SELECT CAST({_STRIP.replace('@C@', 'user_id')} AS INTEGER) AS user_id,
       CAST({_STRIP.replace('@C@', 'plan_id')} AS INTEGER) AS plan_id,
       rating
FROM valid"""
)

PURCHASE_HISTORY_SQL = f"""
WITH typed AS (
  SELECT CAST({_STRIP.replace('@C@', 'user_id')} AS INTEGER) AS user_id,
         CAST({_STRIP.replace('@C@', 'plan_id')} AS INTEGER) AS plan_id
  FROM purchases
  WHERE user_id IS NOT NULL AND plan_id IS NOT NULL
    AND NOT {_BLANK.replace('@C@', 'user_id')} AND NOT {_BLANK.replace('@C@', 'plan_id')}
)
SELECT user_id, list(plan_id ORDER BY plan_id) AS plans FROM typed GROUP BY user_id"""

TARGET_USERS_SQL = f"""
WITH {SCOPE_STEP.strip()},{SCOPED_STEP}
SELECT DISTINCT user_id FROM scoped WHERE user_id IS NOT NULL ORDER BY user_id LIMIT 10"""

LATER_PURCHASES_SQL = f"""
WITH {SCOPE_STEP.strip()},{SCOPED_STEP}, events AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(plan_id AS VARCHAR) AS plan_id, ts, FALSE AS bought FROM scoped
  UNION ALL
  SELECT user_id, plan_id, ts, TRUE FROM purchases
), typed AS (
  SELECT CAST({_STRIP.replace('@C@', 'user_id')} AS INTEGER) AS user_id,
         CAST({_STRIP.replace('@C@', 'plan_id')} AS INTEGER) AS plan_id, ts, bought
  FROM events
  WHERE user_id IS NOT NULL AND plan_id IS NOT NULL
    AND NOT {_BLANK.replace('@C@', 'user_id')} AND NOT {_BLANK.replace('@C@', 'plan_id')}
), known AS (
  SELECT * FROM typed WHERE ts < TIMESTAMP '2025-10-01'
), popular AS (
  SELECT plan_id FROM known GROUP BY plan_id ORDER BY count(*) DESC, plan_id LIMIT 5
), pairs AS (
  SELECT DISTINCT user_id, plan_id FROM typed
  WHERE bought AND ts >= TIMESTAMP '2025-10-01' AND user_id IN (SELECT user_id FROM known)
)
SELECT count(DISTINCT user_id) AS users, count(*) AS pairs,
       count(*) FILTER (plan_id IN (SELECT plan_id FROM popular)) AS popular_hits
FROM pairs"""
