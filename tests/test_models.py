"""Rate models and the recommender: laws that hold whatever the fitted values."""

import math
from datetime import datetime

import pytest

from affinity import jobs
from affinity.operators.conversion import parse_purchases
from affinity.operators import recommend as rec
from affinity.plans import prediction_sql
from affinity.plans import recommendation_sql
from affinity.plans.conversion import conversion_frames
from .support import assert_same_rows, data_dir


def _tables(spark, scale):
    folder = data_dir(scale)
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("plans", "favorites", "purchases")]


@pytest.mark.parametrize("name, sql", [
    ("feature_vectors", prediction_sql.FEATURE_VECTORS_SQL),
    ("train_test_split", prediction_sql.TRAIN_TEST_SPLIT_SQL),
    ("observed_rate_matrix", prediction_sql.OBSERVED_RATE_MATRIX_SQL),
])
def test_model_input_matches_reference_sql(spark, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, data_dir("sf0.001")), sql, data_dir("sf0.001"))


def _factor_map(df):
    return {(r.side, r.id): list(r.features) for r in df.collect()}


def test_recommendation_ties_beyond_the_cut_go_to_smaller_ids(spark):
    """Thirty plans with one fan get equal scores; every user must see the smallest ids."""
    ratings = spark.createDataFrame([(1, p, 0.1) for p in range(130, 100, -1)] + [(2, 200, 0.1), (2, 201, 0.01)], "user_id int, plan_id int, rating double")
    model = rec.fit_recommender(ratings)
    for users in (None, ratings.select("user_id")):
        rows = [r for r in rec.recommend(model, users, 5).collect() if r.user_id == 1]
        assert [(r.rank, r.plan_id) for r in sorted(rows, key=lambda r: r.rank)] == [(n, 100 + n) for n in range(1, 6)]


def test_top_k_ties_go_to_smaller_ids(spark):
    scores = spark.createDataFrame(
        [(1, 30, 0.5), (1, 10, 0.5), (1, 20, 0.9), (1, 40, 0.1), (2, 5, 0.2)], "user_id int, plan_id bigint, score double"
    )
    got = [tuple(r) for r in rec.top_k(scores, 3).orderBy("user_id", "rank").collect()]
    assert got == [(1, 20, 0.9, 1), (1, 10, 0.5, 2), (1, 30, 0.5, 3), (2, 5, 0.2, 1)]


def test_exclude_purchased_keeps_ranks(spark):
    recs = spark.createDataFrame([(1, 10, 0.9, 1), (1, 11, 0.8, 2), (2, 10, 0.7, 1)], "user_id int, plan_id int, score double, rank int")
    bought = spark.createDataFrame([(1, 10), (None, 11), (3, 10)], "user_id int, plan_id bigint")
    got = sorted(tuple(r) for r in rec.exclude_purchased(recs, bought).collect())
    assert got == [(1, 11, 0.8, 2), (2, 10, 0.7, 1)]


def test_evaluation_matches_reference_sql_and_its_own_laws(spark):
    found = jobs.recommender_evaluation(spark, data_dir("sf0.01"))
    assert_same_rows(found.select("users", "pairs", "popular_hits"), recommendation_sql.LATER_PURCHASES_SQL, data_dir("sf0.01"))
    r = found.first()
    assert 0 < r.model_hits <= min(r.pairs, 5 * r.users)
    assert math.isclose(r.model_recall, r.model_hits / r.pairs) and math.isclose(r.popular_recall, r.popular_hits / r.pairs)


def test_published_recommendations_are_the_documents_written(spark, tmp_path):
    from affinity import jobs
    from affinity.sources.documents import DocumentStore

    store = DocumentStore(spark, root=str(tmp_path / "docs"))
    docs = jobs.publish_recommendations(spark, data_dir("sf0.001"), store=store).collect()
    back = store.read("user_product_rating", "userId INT, productId INT, rating DOUBLE, name STRING").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, docs))
    by_user = {}
    for d in docs:
        by_user.setdefault(d.userId, []).append(d.rating)
    assert by_user and all(len(v) <= 5 for v in by_user.values())
