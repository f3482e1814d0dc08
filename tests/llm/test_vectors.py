"""Codes and whitening of vectors against plain single-machine versions, and on rows made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.llm import jobs, vector_codes, vectors, whitening
from tests.support import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def whole_rows(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    kept = [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return sorted((r.vec_id, r.label, [int(np.floor(1024 * float(x))) for x in r.embedding]) for r in kept if r.label is not None) + [
        (r.vec_id, None, [int(np.floor(1024 * float(x))) for x in r.embedding]) for r in kept if r.label is None
    ]


def plain_codes(x, rounds=4, parts=4, entries=256):
    """Exact k-means of each part, comparing every vector with every entry; ``x`` is in the order of the keys."""
    codes, errors, books = [], np.zeros(len(x), np.int64), []
    for part in np.split(x, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            away = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            near = away.argmin(axis=1)
            if turn < rounds:
                for e in np.unique(near):
                    book[e] = part[near == e].sum(axis=0) // (near == e).sum()
        codes.append(near)
        errors += away.min(axis=1)
        books.append(book)
    return np.array(codes).T, errors, np.array(books)


def test_codes_equal_plain_rounds(spark, folder):
    rows = sorted(whole_rows(spark, folder), key=lambda r: r[0])
    codes, errors, books = plain_codes(np.array([r[2] for r in rows]))
    by_label = defaultdict(int)
    for r, e in zip(rows, errors):
        by_label[r[1]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = {(r[0], bytes(c.astype(np.uint8)).hex(), int(e), by_label[r[1]], digest) for r, c, e in zip(rows, codes, errors)}
    got = [tuple(r) for r in jobs.compressed_vectors(spark, folder).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_clustered_vectors_leave_short_lists(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-5000, 5000, (40, 8))
    x = centres[rng.integers(0, 40, 3000)] + rng.integers(-20, 20, (3000, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    got, books = vector_codes.compress(rows, entries=64)
    codes, errors, plain = plain_codes(x, entries=64)
    assert (books.entries == plain).all()
    assert {(r.vec_id, bytes(r.code), r.error) for r in got.collect()} == {(i, bytes(c.astype(np.uint8)), e) for i, (c, e) in enumerate(zip(codes, errors))}
    order = np.argsort(codes[:, 0], kind="stable")
    block = x[order][:128, :2]
    assert len(vector_codes.shortlist(block.min(axis=0), block.max(axis=0), books.entries[0])) < 32


def test_curve_visits_every_cell_in_steps_of_one():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        place = vector_codes.curve_position(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_large_short_repeated_and_clashing_vectors(spark):
    large = 10**11
    made = [(3, [1, 2, 3, 4], "a"), (1, [large, 0, 0, 0], "b"), (1, [5], "c"), (1, [5], "c"), (None, [7, 7, 7, 7], None)]
    rows = spark.createDataFrame(made, "vec_id long, vector array<long>, code2 string").withColumn("place", F.lit(1)).withColumn("rows", F.lit("own"))
    got, books = vector_codes.compress(rows)
    assert got.columns == ["vec_id", "code2", "place", "rows", "code", "error"]
    assert sorted(r.error for r in got.collect()) == [0] * 5 and books.entries.shape == (4, 5, 1)
    empty, _ = vector_codes.compress(rows.limit(0))
    assert empty.count() == 0


def test_only_finite_vectors_take_part_and_none_is_cut(spark):
    made = [(1, [1.5, -0.1]), (2, [float("nan"), 1.0]), (3, [float("-inf")]), (4, None), (5, [None, 1.0]), (6, []), (7, [1e8])]
    rows = spark.createDataFrame(made, "id int, v array<double>").where(vectors.is_finite(F.col("v")))
    assert {r.id: r.w for r in rows.select("id", vectors.whole(F.col("v"), 64).alias("w")).collect()} == {1: [96, -7], 6: [], 7: [6_400_000_000]}
    with pytest.raises(Exception, match="does not fit"):
        spark.createDataFrame([([1e30],)], "v array<double>").select(vectors.whole(F.col("v"), 64)).collect()


def test_whitening_equals_full_decomposition(spark, folder):
    rows = {r[0]: [v + 100_000 for v in r[2]] for r in whole_rows(spark, folder)}
    x = np.array(list(rows.values()))
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - total / n) @ axes / np.sqrt(values)
    got = defaultdict(dict)
    for r in jobs.whitened_vectors(spark, folder).collect():
        got[r.vec_id][r.component] = r
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    assert got.keys() == rows.keys() and all(sorted(g) == list(range(1, 9)) for g in got.values())
    for k in range(8):
        found = np.array([got[key][k + 1].whitened for key in rows])
        assert min(np.abs(found - want[:, k]).max(), np.abs(found + want[:, k]).max()) < 1e-6
    assert [got[key][1].deviation for key in rows] == [sum((n * int(a) - int(t)) ** 2 for a, t in zip(v, total)) for v in x]


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0, 0], [1] * 20, [3], [0, 0], [9, 1e-14, 0], list(range(40, 0, -1))])
def test_components_with_equal_or_no_variance(values):
    turn = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.leading_eigenvectors(matrix, 8)
    want = [v for v in sorted(values, reverse=True)[:8] if v > 1e-11 * sum(values)]
    assert found == pytest.approx(want)
    assert np.allclose(matrix @ axes, axes * found) and np.allclose(axes.T @ axes, np.eye(len(want)))
    for bound in (0.5, 2.5, 4.5):
        assert whitening.count_above(matrix, bound) == sum(v > bound for v in values)


def test_equal_vectors_have_no_components(spark):
    rows = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id long, vector array<long>")
    for part in (rows, rows.limit(0)):
        model, same = whitening.fit_whitening(part)
        assert len(model.variances) == 0 and whitening.identity_error(same, model) == 0
        assert all(r.w.deviation == 0 and r.w.places == [] for r in same.select(whitening.whitened("vector", model, spark).alias("w")).collect())
