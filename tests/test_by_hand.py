"""Small cases with results worked out by hand."""

import pytest
from pyspark.errors import PySparkException

from affinity.operators import conversion, lines, recommend


def test_keyword_lines_and_counts(spark):
    text = spark.createDataFrame([("spark spark",), ("Spark",), ("hadoop and spark",), ("",)], "value string")
    assert [r.value for r in lines.matching_lines(text).collect()] == ["spark spark", "hadoop and spark"]
    counts = {r.keyword: r.lines for r in lines.keyword_counts(text, ["spark", "hadoop", "flink"]).collect()}
    assert counts == {"spark": 2, "hadoop": 1, "flink": 0}


def test_plans_out_of_scope_have_no_name(spark):
    recs = spark.createDataFrame([(1, 5, 0.5), (1, 6, 0.4)], "user_id int, plan_id int, score double")
    scope = spark.createDataFrame([(5, "travel")], "plan_id long, name string")
    named = recommend.with_plan_names(recs, scope, "plan_id")
    assert {(r.plan_id, r.name) for r in named.collect()} == {(5, "travel"), (6, None)}


def test_total_stands_on_every_row(spark):
    counts = spark.createDataFrame([(1, "3", 2), (2, None, 1)], "user_id int, purchase_category string, n long")
    total = spark.createDataFrame([(9,)], "total long")
    assert {tuple(r) for r in conversion.with_total(counts, total).collect()} == {(1, "3", 2, 9), (2, None, 1, 9)}


def test_record_ids_beyond_int_fail(spark):
    item = recommend.ITEM_COL
    recs = spark.createDataFrame([(1, 2**31, 0.5)], f"user_id int, {item} long, score double")
    with pytest.raises(PySparkException, match="out of INT range"):
        recommend.recommendation_records(recs).collect()
