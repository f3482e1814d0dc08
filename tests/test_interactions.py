"""Ratings built from favorites and purchases."""

import pytest
from pyspark.errors import PySparkException

from affinity import jobs
from affinity.operators import interactions as inter
from affinity.plans import recommendation_sql as S
from .support import assert_same_rows, data_dir


@pytest.mark.parametrize(
    "name, sql",
    [
        ("event_projection", S.EVENT_PROJECTION_SQL),
        ("weighted_events", S.WEIGHTED_EVENTS_SQL),
        ("valid_interactions", S.VALID_INTERACTIONS_SQL),
        ("typed_ratings", S.TYPED_RATINGS_SQL),
        ("purchase_history", S.PURCHASE_HISTORY_SQL),
        ("target_users", S.TARGET_USERS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, sql, scale):
    assert_same_rows(getattr(jobs, name)(spark, data_dir(scale)), sql, data_dir(scale))


def test_unreadable_ids_fail_the_job(spark):
    df = spark.createDataFrame([("12", "x7", 0.1)], "user_id string, plan_id string, rating double")
    with pytest.raises(PySparkException):
        inter.to_ratings(inter.drop_blank_ids(df)).collect()
    big = spark.createDataFrame([("12", "4294967296", 0.1)], "user_id string, plan_id string, rating double")
    with pytest.raises(PySparkException):
        inter.to_ratings(big).collect()


def test_purchase_history_keeps_repeats(spark):
    purchases = spark.createDataFrame(
        [("1", "5"), ("1", "3"), ("1", "5"), (" 01", "3"), ("2", " "), ("\t", "4")], "user_id string, plan_id string"
    )
    got = {r.user_id: r.plans for r in inter.purchase_history(purchases).collect()}
    assert got == {1: [3, 3, 5, 5]}
