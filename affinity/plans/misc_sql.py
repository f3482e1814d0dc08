"""Reference SQL for the table, text, document and SQL-access jobs (DuckDB)."""

from __future__ import annotations

from .conversion_sql import USER_CATEGORY_RATES_SQL, USER_RATE_STEPS

TABLE_SCAN_SQL = "SELECT user_id, plan_id, ts FROM favorites"

ROW_COUNT_SQL = """
SELECT 'plans' AS table_name, count(*) AS rows FROM plans
UNION ALL SELECT 'favorites', count(*) FROM favorites
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'favorite_export', count(*) FROM favorite_export
UNION ALL SELECT 'file_lines', count(*) FROM file_lines
UNION ALL SELECT 'store_docs', count(*) FROM store_docs"""

KEYWORD_LINES_SQL = "SELECT value FROM file_lines WHERE contains(value, 'spark')"

KEYWORD_LINE_COUNTS_SQL = """
SELECT 'spark' AS keyword, count(*) FILTER (WHERE contains(value, 'spark')) AS lines FROM file_lines
UNION ALL
SELECT 'hadoop', count(*) FILTER (WHERE contains(value, 'hadoop')) FROM file_lines"""

COLLECTION_PROFILE_SQL = """
SELECT coll, count(*) AS documents, min(doc_id) AS first_doc_id, arg_min(body, doc_id) AS first_doc
FROM store_docs GROUP BY coll"""

SQL_FUNCTIONS_SQL = USER_CATEGORY_RATES_SQL

SQL_VIEWS_SQL = (
    USER_RATE_STEPS
    + """
SELECT 'conv_scoped_favorites' AS view_name, count(*) AS rows FROM scoped
UNION ALL SELECT 'conv_favorite_counts', count(*) FROM fc
UNION ALL SELECT 'conv_conversion_counts', count(*) FROM cc
UNION ALL SELECT 'conv_weighted_purchases', count(*) FROM purchases"""
)

# Typed fields of stored documents: a JSON number of the right kind, or an
# integer wrapped as {"$numberLong": "..."}; strings, missing fields and
# bodies that are not valid JSON give NULL.
_INT_FIELD = """
CASE json_type(body, '$.@F@')
  WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(body, '$.@F@') AS @T@)
  WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(body, '$.@F@') AS @T@)
  WHEN 'DOUBLE' THEN CASE WHEN CAST(json_extract_string(body, '$.@F@') AS DOUBLE)
                               = floor(CAST(json_extract_string(body, '$.@F@') AS DOUBLE))
                          THEN TRY_CAST(CAST(json_extract_string(body, '$.@F@') AS DOUBLE) AS @T@) END
  WHEN 'OBJECT' THEN TRY_CAST(json_extract_string(body, '$.@F@."$numberLong"') AS @T@)
END"""

_DOUBLE_FIELD = """
CASE WHEN json_type(body, '$.@F@') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
     THEN CAST(json_extract_string(body, '$.@F@') AS DOUBLE) END"""


def _field(template: str, name: str, type_name: str = "BIGINT") -> str:
    return template.replace("@F@", name).replace("@T@", type_name)


DOCUMENT_SCAN_SQL = f"""
WITH d AS (SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS body
           FROM store_docs WHERE coll = 'user_product_rating')
SELECT doc_id,
       {_field(_INT_FIELD, 'userId')} AS userId,
       {_field(_INT_FIELD, 'productId')} AS productId,
       {_field(_DOUBLE_FIELD, 'rating')} AS rating
FROM d"""

DOCUMENT_SCAN_NAMED_SQL = f"""
WITH d AS (SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS body
           FROM store_docs WHERE coll = 'favor_predict')
SELECT doc_id,
       {_field(_INT_FIELD, 'favoriteCategoryId', 'INTEGER')} AS favoriteCategoryId,
       {_field(_INT_FIELD, 'insureCategoryId', 'INTEGER')} AS insureCategoryId,
       {_field(_DOUBLE_FIELD, 'prediction')} AS prediction,
       {_field(_INT_FIELD, 'pcount')} AS pcount
FROM d"""

# The sequence documents hold one key, quoted or not: {test: 5} or {"test": 5}.
JSON_TO_RECORDS_SQL = r"""
SELECT doc_id,
       TRY_CAST(regexp_extract(body, '^\{\s*"?test"?\s*:\s*(-?[0-9]+)\s*\}$', 1) AS INTEGER) AS test
FROM store_docs WHERE coll = 'test_seq'"""
