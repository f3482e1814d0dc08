"""Whitening of embeddings along their leading principal components.

Sums and products of the vectors are taken in whole numbers, so the covariance
does not depend on how the rows are spread over tasks. Its leading eigenvectors come
from contour integration (the FEAST method): solving the covariance, shifted by points of a
circle in the complex plane, for a few random vectors projects them onto the
eigenvectors whose eigenvalues lie within the circle. A Rayleigh-Ritz step
separates them. The signs of a symmetric factorization (its inertia) count
the eigenvalues above any bound without computing them: that finds the
intervals, and proves that no eigenvector in them was missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from affinity.llm.vectors import EXACT, ExactSums, largest, matrix, same_width, summed

NODES = 12
FLAT = 1e-11  # components with a smaller share of the variance are rounding errors


def count_above(symmetric: np.ndarray, bound: float) -> int:
    """How many eigenvalues exceed ``bound``: the positive pivots of a factorization with 1x1 and 2x2 pivots."""
    rest = symmetric - bound * np.eye(len(symmetric))
    positive = 0
    while len(rest):
        size = np.abs(rest)
        one = int(np.argmax(size.diagonal()))
        row, column = divmod(int(np.argmax(np.triu(size, 1))), len(rest))
        if size[one, one] == size[row, column] == 0:
            break
        if size[one, one] >= 0.64 * size[row, column]:
            pivot = [one]
            positive += rest[one, one] > 0
        else:
            pivot = [row, column]  # its off-diagonal element is so large that one eigenvalue has either sign
            positive += 1
        keep = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return int(positive)


def _bracket(symmetric: np.ndarray, rank: int, top: float) -> tuple[float, float]:
    """Bounds close around the eigenvalue of this rank, 1 for the largest, all being between ``-top`` and ``top``."""
    low, high = -top, top
    while high - low > 1e-7 * top:
        middle = (low + high) / 2
        if count_above(symmetric, middle) >= rank:
            low = middle
        else:
            high = middle
    return low, high


def eigenvectors_between(symmetric: np.ndarray, low: float, high: float, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between the bounds, falling, and their unit eigenvectors as columns."""
    expected = count_above(symmetric, low) - count_above(symmetric, high)
    width = len(symmetric)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    around = radius * np.exp(0.5j * np.pi * (1 + points))
    solvers = [np.linalg.inv((centre + z) * np.eye(width) - symmetric) * (w * z / 2) for z, w in zip(around, weights)]
    basis = np.random.default_rng(11).standard_normal((width, min(width, expected + expected // 2 + 8)))
    scale = np.abs(symmetric).sum(axis=1).max()
    for _ in range(rounds):
        basis = np.linalg.qr(sum((solve @ basis).real for solve in solvers))[0]
        values, turn = np.linalg.eigh(basis.T @ symmetric @ basis)
        basis = basis @ turn
        inside = (low < values) & (values < high)
        off = np.linalg.norm(symmetric @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if inside.sum() == expected and off.max(initial=0) <= 1e-14 * width * scale:
            return values[inside][::-1], basis[:, inside][:, ::-1]
    raise ArithmeticError(f"{expected} eigenvalues lie between {low} and {high}, but {inside.sum()} eigenvectors were found")


def leading_eigenvectors(symmetric: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their eigenvectors as columns; without those that are next to nothing."""
    trace = float(np.trace(symmetric))
    most = min(most, count_above(symmetric, FLAT * trace)) if trace > 0 else 0
    if not most:
        return np.zeros(0), np.zeros((len(symmetric), 0))
    top = float(np.abs(symmetric).sum(axis=1).max()) * (1 + 1e-6)
    # The interval ends in a wide gap after the last eigenvalue asked for, so that the circle parts them well.
    reach, gaps = 8, []
    while not gaps or max(gaps)[0] < 1e-6 * top:
        ranks = range(most, min(len(symmetric), most + reach) + 1)
        near = [_bracket(symmetric, r, top) for r in ranks]
        gaps = [(above[0] - below[1], (above[0] + below[1]) / 2) for above, below in zip(near, near[1:])]
        if ranks[-1] == len(symmetric):
            gaps.append((top, near[-1][0] - 0.05 * top))
        reach *= 2
    low = max(gaps)[1]
    high = _bracket(symmetric, 1, top)[1] + 0.01 * top
    values, vectors = eigenvectors_between(symmetric, low, high)
    return values[:most], vectors[:, :most]


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, their sums by dimension, total variance, and the components with their variances."""

    rows: int
    sums: tuple[int, ...]
    trace: float
    variances: np.ndarray
    components: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's place along each component, in standard deviations."""
        middle, rest = _middle(self.sums, self.rows)
        return (vectors - middle - rest) @ (self.components / np.sqrt(self.variances))

    def deviation(self, vectors: np.ndarray) -> np.ndarray:
        """Sum over the dimensions of (rows * x - sum)^2, exact; fails where it does not fit a long."""
        middle, _ = _middle(self.sums, self.rows)
        left = np.array([s - self.rows * int(m) for s, m in zip(self.sums, middle)], np.int64)
        away = vectors - middle
        if vectors.shape[1] * (self.rows * (largest(away) + 1)) ** 2 < 2.0**62:
            return ((away * self.rows - left) ** 2).sum(axis=1)
        exact = ((away.astype(object) * self.rows - left) ** 2).sum(axis=1)
        return np.array([int(x) for x in exact], np.int64)


def _middle(sums: tuple[int, ...], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each dimension as a whole number and the rest."""
    whole = [s // max(1, rows) for s in sums]
    return np.array(whole, np.int64), np.array([(s - rows * w) / max(1, rows) for s, w in zip(sums, whole)])


def _add_products(sums: ExactSums, away: np.ndarray) -> None:
    """Add the products of all pairs of dimensions, in pieces small enough for exact products of doubles."""
    bound = largest(away) ** 2
    if bound >= EXACT:
        raise OverflowError("products of vector components are not exact; scale the vectors down")
    piece = max(1, int(min(len(away), EXACT / max(bound, 1) - 1)))
    for start in range(0, len(away), piece):
        part = away[start : start + piece].astype(float)
        sums.add(part.T @ part, bound * len(part))


def fit_whitening(vectors: DataFrame, components: int = 8) -> tuple[Whitening, DataFrame]:
    """Learn the whitening of ``vectors`` (vector: array of long, no NULLs) from every row.

    Returns it with the rows, whose shorter vectors are filled up with zeros.
    Directions in which the vectors do not vary are no components, so there may
    be fewer than asked for, and none for equal vectors or an empty table.
    """
    vectors, width = same_width(vectors)

    def add_vectors(total: ExactSums, batch: pa.RecordBatch) -> None:
        x = matrix(batch.column(0), width)
        total.add(np.append(x.sum(axis=0), len(x)), len(x) * (largest(x) + 1))

    *sums, rows = (int(s) for s in summed(vectors.select("vector"), (width + 1,), add_vectors))
    middle, rest = _middle(tuple(sums), rows)
    products = summed(vectors.select("vector"), (width, width), lambda total, batch: _add_products(total, matrix(batch.column(0), width) - middle))
    covariance = products.astype(float) / max(1, rows) - np.outer(rest, rest)
    values, directions = leading_eigenvectors(covariance, components)
    return Whitening(rows, tuple(sums), float(np.trace(covariance)), values, directions), vectors


def whitened(vector: Column | str, model: Whitening, spark) -> Column:
    """(deviation, places) of each vector: its exact squared distance from the mean times rows^2, and its place along each component."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("deviation long, places array<double>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, len(shared.value.sums)), np.int64)
            yield pd.DataFrame({"deviation": shared.value.deviation(x), "places": list(shared.value.apply(x))})

    return place(vector)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    size = len(model.variances)
    if not size:
        return 0.0
    places = vectors.select(whitened("vector", model, vectors.sparkSession)["places"].alias("p"))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    cells = places.agg(*[F.covar_pop(F.col("p")[i], F.col("p")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(cells, pairs))
