"""Reference SQL for the conversion jobs, written for DuckDB.

Each constant is a standalone query over tables named ``plans``, ``favorites``
and ``purchases`` that states what the matching Spark job returns, in the
most direct relational form: pairs are built by a plain join and rates by the
rounding formula. The tests run these in DuckDB and compare the results with
the Spark jobs.
"""

from __future__ import annotations

# White space as in the Spark jobs (Java's Character.isWhitespace), in RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"

# Shared steps. Each constant below is one complete query built from them.
_SCOPE = """
scope AS (
  SELECT plan_id, product_id, name, category_id, category_name FROM plans
  WHERE category_name IN ('意外保险', '健康保险', '旅游保险', '人寿保险', '家财保险')
)"""

_SCOPED_BY_PLAN = """
scoped AS (
  SELECT f.fav_id, f.user_id, f.plan_id, f.ts, s.category_id
  FROM favorites f JOIN scope s ON f.plan_id = s.plan_id
)"""

_SCOPED_BY_PRODUCT = """
scoped AS (
  SELECT f.fav_id, f.user_id, f.plan_id, f.ts, s.category_id
  FROM favorites f JOIN scope s ON f.plan_id = s.product_id
)"""

_PARSED = f"""
stripped AS (
  SELECT order_id,
         regexp_replace(user_id, '\\A{_WS}+|{_WS}+\\z', '', 'g') AS u,
         regexp_replace(plan_id, '\\A{_WS}+|{_WS}+\\z', '', 'g') AS p,
         category_id, ts
  FROM purchases
), parsed AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS plan_id,
         category_id AS purchase_category, ts
  FROM stripped
)"""

_PAIRS = """
pairs AS (
  SELECT f.user_id, f.plan_id, p.purchase_category, p.ts AS purchase_ts, f.ts AS favorite_ts
  FROM parsed p JOIN scoped f
    ON p.user_id = f.user_id AND p.plan_id = f.plan_id AND p.ts > f.ts
)"""

_COUNTS = """
fc AS (
  SELECT user_id, category_id AS favorite_category_id, count(*) AS n FROM scoped GROUP BY ALL
), cc AS (
  SELECT user_id, purchase_category, count(*) AS n FROM pairs GROUP BY ALL
)"""

_CATEGORY = f"""
CASE WHEN @C@ IS NULL OR regexp_full_match(@C@, '{_WS}*') THEN 0
     ELSE CAST(regexp_replace(@C@, '\\A{_WS}+|{_WS}+\\z', '', 'g') AS INTEGER) END"""


def _rates(total_sql: str) -> str:
    return f"""
rates AS (
  SELECT fc.user_id, fc.favorite_category_id,
         {_CATEGORY.replace('@C@', 'cc.purchase_category')} AS purchase_category_id,
         cc.n AS conv_n, ({total_sql}) AS total
  FROM fc LEFT JOIN cc ON fc.user_id = cc.user_id
), quotients AS (
  SELECT *, CAST(conv_n AS DOUBLE) / CAST(total AS DOUBLE) AS r FROM rates
), parts AS (
  SELECT *, r * 1000 AS p, r * 134217729 - (r * 134217729 - r) AS hi FROM quotients
), milli AS (
  SELECT user_id, favorite_category_id, purchase_category_id, conv_n, total, r,
         CASE WHEN conv_n IS NULL THEN 0
              ELSE CAST(ceil(p) AS BIGINT)
                   + CASE WHEN p = ceil(p) AND (hi * 1000 - p) + (r - hi) * 1000 > 0 THEN 1 ELSE 0 END
         END AS binary_milli,
         CASE WHEN conv_n IS NULL THEN 0 ELSE (conv_n * 1000 + total - 1) // total END AS exact_milli
  FROM parts
)"""


def _with(*steps: str) -> str:
    return "WITH " + ",".join(steps)


_TOTAL_FAVORITES = "SELECT count(*) FROM scoped"
_TOTAL_GROUPS = "SELECT count(*) FROM fc"

# The steps up to the user rates (``milli``: user, categories, conversions,
# total and the rate in thousandths), for queries that build on them.
USER_RATE_STEPS = _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS, _rates(_TOTAL_FAVORITES))
WHITESPACE_CLASS = _WS
SCOPE_STEP = _SCOPE
SCOPED_STEP = _SCOPED_BY_PLAN

PRODUCT_SCOPE_SQL = _with(_SCOPE) + "\nSELECT * FROM scope"

SCOPED_FAVORITES_SQL = _with(_SCOPE, _SCOPED_BY_PLAN) + "\nSELECT * FROM scoped"

SCOPED_FAVORITES_BY_PRODUCT_SQL = _with(_SCOPE, _SCOPED_BY_PRODUCT) + "\nSELECT * FROM scoped"

PURCHASES_AFTER_FAVORITE_SQL = _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS) + "\nSELECT * FROM pairs"

FAVORITE_COUNTS_SQL = _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS) + "\nSELECT * FROM fc"

CONVERSION_COUNTS_SQL = _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS) + "\nSELECT * FROM cc"

TOTAL_FAVORITES_SQL = _with(_SCOPE, _SCOPED_BY_PLAN) + "\nSELECT count(*) AS total FROM scoped"

TOTAL_FAVORITE_GROUPS_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS) + "\nSELECT count(*) AS total FROM fc"
)

CONVERSIONS_WITH_TOTAL_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS)
    + "\nSELECT cc.*, (SELECT count(*) FROM scoped) AS total FROM cc"
)

ROUNDED_RATE_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS)
    + """,
q AS (SELECT cc.*, (SELECT count(*) FROM scoped) AS total FROM cc),
h AS (SELECT *, CAST(n AS DOUBLE) / CAST(total AS DOUBLE) AS r FROM q),
k AS (SELECT *, r * 1000 AS p, r * 134217729 - (r * 134217729 - r) AS hi FROM h)
SELECT user_id, purchase_category, n, total,
       (CAST(ceil(p) AS BIGINT)
        + CASE WHEN p = ceil(p) AND (hi * 1000 - p) + (r - hi) * 1000 > 0 THEN 1 ELSE 0 END) / 1000.0 AS rate
FROM k"""
)

USER_CATEGORY_RATES_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS, _rates(_TOTAL_FAVORITES))
    + "\nSELECT user_id, favorite_category_id, purchase_category_id, binary_milli / 1000.0 AS rate FROM milli"
)

_MATRIX_BINARY = """
SELECT favorite_category_id, purchase_category_id, sum(binary_milli) / 1000.0 AS total_rate
FROM milli GROUP BY ALL"""

CATEGORY_CONVERSION_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS, _rates(_TOTAL_FAVORITES)) + _MATRIX_BINARY
)

CATEGORY_CONVERSION_LITERAL_SQL = (
    _with(_SCOPE, _SCOPED_BY_PRODUCT, _PARSED, _PAIRS, _COUNTS, _rates("SELECT 1"))
    + """
SELECT favorite_category_id, purchase_category_id, CAST(sum(coalesce(conv_n, 0)) AS DOUBLE) AS total_rate
FROM milli GROUP BY ALL"""
)

CATEGORY_CONVERSION_EXACT_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS, _rates(_TOTAL_FAVORITES))
    + """
SELECT favorite_category_id, purchase_category_id, sum(exact_milli) / 1000.0 AS total_rate
FROM milli GROUP BY ALL"""
)

CATEGORY_CONVERSION_UNROUNDED_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS, _rates(_TOTAL_FAVORITES))
    + """
SELECT favorite_category_id, purchase_category_id, sum(coalesce(r, 0.0)) AS total_rate
FROM milli GROUP BY ALL"""
)

CATEGORY_CONVERSION_BY_GROUPS_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS, _rates(_TOTAL_GROUPS)) + _MATRIX_BINARY
)

RATE_MATRIX_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS, _rates(_TOTAL_FAVORITES))
    + """
SELECT favorite_category_id, purchase_category_id, sum(binary_milli) / 1000.0 AS total_rate,
       count(*) AS users
FROM milli GROUP BY ALL"""
)

TABLE_PREVIEW_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS, _COUNTS, _rates(_TOTAL_FAVORITES))
    + _MATRIX_BINARY
    + "\nORDER BY favorite_category_id ASC NULLS FIRST, purchase_category_id ASC NULLS FIRST LIMIT 20"
)

CATEGORY_OR_ZERO_SQL = f"""
SELECT order_id, category_id AS category_text, {_CATEGORY.replace('@C@', 'category_id')} AS category_id
FROM purchases"""

PLAN_CONVERSION_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED, _PAIRS)
    + """,
fans AS (SELECT plan_id, count(DISTINCT user_id) AS n FROM scoped GROUP BY plan_id),
buyers AS (SELECT plan_id, count(DISTINCT user_id) AS n FROM pairs GROUP BY plan_id)
SELECT p.plan_id, p.name, p.category_id, coalesce(f.n, 0) AS favorited_users, coalesce(b.n, 0) AS converted_users,
       CASE WHEN f.n > 0 THEN coalesce(b.n, 0) / f.n END AS conversion_rate
FROM plans p LEFT JOIN fans f USING (plan_id) LEFT JOIN buyers b USING (plan_id)
WHERE p.category_name IN ('意外保险', '健康保险', '旅游保险', '人寿保险', '家财保险')"""
)

TIME_TO_PURCHASE_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED)
    + """,
delays AS (
  SELECT p.order_id, f.category_id, min(epoch_us(p.ts) - epoch_us(f.ts)) AS delay
  FROM parsed p JOIN scoped f ON p.user_id = f.user_id AND p.plan_id = f.plan_id AND p.ts > f.ts
  GROUP BY ALL
), placed AS (
  SELECT category_id, delay, row_number() OVER (PARTITION BY category_id ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY category_id) AS orders
  FROM delays
)
SELECT category_id, any_value(orders) AS orders,
       min(delay) FILTER (place * 100 >= orders * 50) / 1e6 AS median_seconds,
       min(delay) FILTER (place * 100 >= orders * 90) / 1e6 AS p90_seconds
FROM placed GROUP BY category_id"""
)

SIMILAR_PLANS_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN)
    + """,
fans AS (SELECT DISTINCT user_id, plan_id FROM scoped WHERE user_id IS NOT NULL),
sizes AS (SELECT plan_id, count(*) AS n FROM fans GROUP BY plan_id),
common AS (
  SELECT a.plan_id, b.plan_id AS similar_plan_id, count(*) AS common_users
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.plan_id <> b.plan_id GROUP BY ALL
), alike AS (
  SELECT c.*, common_users / (x.n + y.n - common_users) AS similarity
  FROM common c JOIN sizes x ON x.plan_id = c.plan_id JOIN sizes y ON y.plan_id = c.similar_plan_id
)
SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY similarity DESC, similar_plan_id) AS rank
FROM alike QUALIFY rank <= 5"""
)

PURCHASE_SURVIVAL_SQL = (
    _with(_SCOPE, _SCOPED_BY_PLAN, _PARSED)
    + """,
wishes AS (
  SELECT user_id, plan_id, any_value(category_id) AS category_id, min(ts) AS since
  FROM scoped WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, plan_id
), ended AS (
  SELECT w.*, (SELECT min(p.ts) FROM parsed p WHERE p.user_id = w.user_id AND p.plan_id = w.plan_id AND p.ts > w.since) AS bought_at
  FROM wishes w
), lengths AS (
  SELECT category_id, bought_at IS NOT NULL AS is_bought,
         (epoch_us(coalesce(bought_at, (SELECT max(ts) FROM (SELECT ts FROM favorites UNION ALL SELECT ts FROM purchases)))) - epoch_us(since))
           // 86400000000 AS day
  FROM ended
), days AS (
  SELECT category_id, day, count(*) FILTER (is_bought) AS bought FROM lengths GROUP BY ALL HAVING bought > 0
), risks AS (
  SELECT d.category_id, d.day, d.bought, count(*) AS at_risk
  FROM days d JOIN lengths l ON l.category_id IS NOT DISTINCT FROM d.category_id AND l.day >= d.day GROUP BY ALL
)
SELECT category_id, CAST(day AS INT) AS day, at_risk, bought,
       product(1 - bought / at_risk) OVER (PARTITION BY category_id ORDER BY day) AS unbought
FROM risks"""
)

ACTIVITY_BURSTS_SQL = """
WITH events AS (
  SELECT DISTINCT fav_id, user_id, plan_id, ts FROM favorites WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, fav_id) > INTERVAL 12 HOUR, true) AS starts FROM events
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, fav_id) AS burst FROM marked
)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS favorites, count(DISTINCT plan_id) AS plans
FROM numbered GROUP BY user_id, burst HAVING count(*) >= 5"""
