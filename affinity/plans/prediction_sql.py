"""Reference SQL for the model-input steps of the rate-prediction job (DuckDB)."""

from __future__ import annotations

from .conversion_sql import USER_RATE_STEPS

MODEL_ROW_STEPS = (
    USER_RATE_STEPS
    + """,
model_rows AS (
  SELECT user_id, favorite_category_id, purchase_category_id, binary_milli / 1000.0 AS rate
  FROM milli WHERE user_id IS NOT NULL AND favorite_category_id IS NOT NULL
), split_rows AS (
  SELECT *, CASE WHEN ('0x' || substr(md5(concat_ws('|', '42', user_id, favorite_category_id,
                                                        purchase_category_id)), 1, 8))::BIGINT % 100 < 70
                 THEN 'train' ELSE 'test' END AS split
  FROM model_rows
)"""
)

FEATURE_VECTORS_SQL = (
    MODEL_ROW_STEPS
    + """
SELECT user_id, favorite_category_id, purchase_category_id, rate,
       [CAST(user_id AS DOUBLE), CAST(favorite_category_id AS DOUBLE), CAST(purchase_category_id AS DOUBLE)]
         AS features
FROM model_rows"""
)

TRAIN_TEST_SPLIT_SQL = MODEL_ROW_STEPS + "\nSELECT * FROM split_rows"

OBSERVED_RATE_MATRIX_SQL = (
    MODEL_ROW_STEPS
    + """
SELECT favorite_category_id, purchase_category_id, avg(rate) AS rate, count(favorite_category_id) AS pcount
FROM split_rows WHERE split = 'train' GROUP BY ALL"""
)
