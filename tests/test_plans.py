"""Physical plans: native expressions only, no pair-producing joins, pruned scans."""

import pytest

from affinity import jobs

from .support import data_dir

JOBS = [
    "category_conversion",
    "category_conversion_literal",
    "conversion_counts",
    "user_category_rates",
    "rate_matrix",
    "purchases_after_favorite",
    "typed_ratings",
    "purchase_history",
    "keyword_line_counts",
    "collection_profile",
    "document_scan",
    "sql_functions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pair_joins(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans a {node}"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.category_conversion(spark, data_dir("sf0.001")))
    schemas = [line.split("ReadSchema: struct<")[-1].rstrip(">") for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for schema in schemas:
        fields = {part.split(":")[0] for part in schema.split(",")}
        assert not fields & {"dt", "order_id", "name", "product_id"}, schema


def test_catalog_is_broadcast_and_filtered_at_the_scan(spark):
    plan = jobs.category_conversion(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [In(category_name" in plan


def test_top_k_keeps_k_rows_per_partition_before_the_shuffle(spark):
    from affinity.operators.recommend import top_k

    scores = spark.range(1000).selectExpr("CAST(id % 7 AS INT) AS user_id", "id AS plan_id", "rand(1) AS score")
    plan = _plan(top_k(scores, 5))
    assert "WindowGroupLimit" in plan and "Partial" in plan
