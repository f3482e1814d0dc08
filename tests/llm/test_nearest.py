"""Exact search with large components, ties and clusters; all vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.llm import nearest


def plain(vectors, k):
    """Best k of all other rows for every tenth row, in Python's whole numbers."""
    want = set()
    for q in range(0, len(vectors), 10):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return want


@pytest.mark.parametrize("scale, outlier", [(3, None), (1_000_000, None), (100_000_000, None), (40, 100_000_000 * 64)])
def test_scores_equal_exact_arithmetic(spark, scale, outlier):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-scale, scale + 1, (3000, 4)).tolist()
    if outlier:
        vectors[7][2] = vectors[10][1] = outlier
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    got = [tuple(r) for r in nearest.top_k(rows, F.col("vec_id") % 10 == 0, k=5, part_rows=700).collect()]
    assert len(got) == 1500 and set(got) == plain(vectors, 5)


def test_score_beyond_a_long_fails(spark):
    rows = spark.createDataFrame([(0, [1 << 40]), (1, [1 << 40])], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="does not fit a long"):
        nearest.top_k(rows, F.col("vec_id") == 0).collect()


def test_clusters_leave_most_blocks_unread():
    rng = np.random.default_rng(5)
    centres = np.eye(16, dtype=int) * 100
    vectors = np.repeat(centres, nearest.BLOCK, axis=0) + rng.integers(-5, 6, (16 * nearest.BLOCK, 16))
    blocks = nearest.Blocks(np.arange(len(vectors)), vectors)
    asked = np.arange(0, len(vectors), 64)
    where, ids, scores = blocks.search(asked, vectors[asked], 20)
    assert blocks.scored == len(asked)  # one of 16 blocks each
    full = vectors[asked] @ vectors.T
    full[np.arange(len(asked)), asked] = nearest.LOWEST
    assert (np.sort(full, axis=1)[:, :-21:-1].ravel() == scores).all()
