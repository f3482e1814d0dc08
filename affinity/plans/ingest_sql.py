"""Reference SQL for the warehouse loads, written for DuckDB."""

from __future__ import annotations

# Rows of the valid export lines: exactly three fields after stripping one
# leading byte-order mark and one trailing carriage return; fields trimmed of
# spaces and unquoted; empty fields NULL; other fields must parse.
FAVORITES_CSV_INGEST_SQL = r"""
WITH l AS (
  SELECT regexp_replace(regexp_replace(value, '^' || chr(65279), ''), '\r$', '') AS line FROM favorite_export
), f AS (
  SELECT string_split(line, ',') AS parts FROM l
), t AS (
  SELECT len(parts) AS n,
         [CASE WHEN regexp_full_match(trim(x, ' '), '".*"') AND length(trim(x, ' ')) >= 2
               THEN trim(x, ' ')[2:-2] ELSE trim(x, ' ') END FOR x IN parts] AS v
  FROM f
), typed AS (
  SELECT n, v[1] AS u, v[2] AS p, v[3] AS t,
         CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN TRY_CAST(v[1] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(v[2], '[+-]?[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END AS plan_id,
         CASE WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(v[3] AS TIMESTAMP) END AS ts
  FROM t
)
SELECT user_id, plan_id, ts FROM typed
WHERE n = 3 AND (u = '' OR user_id IS NOT NULL) AND (p = '' OR plan_id IS NOT NULL) AND (t = '' OR ts IS NOT NULL)
"""

# White space as in the Spark jobs, in RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"

# Orders whose ids are integers; a blank category is 0.
CLEAN_PURCHASES_SQL = rf"""
WITH stripped AS (
  SELECT DISTINCT order_id, ts, dt,
         regexp_replace(user_id, '\A{_WS}+|{_WS}+\z', '', 'g') AS u,
         regexp_replace(plan_id, '\A{_WS}+|{_WS}+\z', '', 'g') AS p,
         coalesce(regexp_replace(category_id, '\A{_WS}+|{_WS}+\z', '', 'g'), '') AS c
  FROM purchases
), typed AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS plan_id,
         CASE WHEN c = '' THEN 0 WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS category_id,
         ts, dt
  FROM stripped
)
SELECT * FROM typed WHERE user_id IS NOT NULL AND plan_id IS NOT NULL AND category_id IS NOT NULL"""
