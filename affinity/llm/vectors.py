"""Vectors of whole numbers: from a column of floating-point vectors to exact matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 2.0**53  # whole numbers below it are exact as doubles


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    inside = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(inside, F.lit(False))


def whole(vector: Column, scale: int, shift: int = 0) -> Column:
    """floor(scale * x) + shift of each component as a long; a component beyond the range of longs fails the job."""

    def component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        too_large = F.raise_error(F.lit(f"a vector's component times {scale} does not fit a long")).cast("long")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + shift).otherwise(too_large)

    return F.transform(vector, component)


def same_width(rows: DataFrame, column: str = "vector", multiple: int = 1) -> tuple[DataFrame, int]:
    """``rows`` with zeros after the shorter vectors, and the common width, a multiple of ``multiple``."""
    width = rows.agg(F.max(F.size(column))).first()[0] or 0
    width = -(-width // multiple) * multiple
    filled = F.concat(column, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(column)))
    return rows.withColumn(column, F.when(F.size(column) < width, filled).otherwise(F.col(column))), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def largest(values: np.ndarray) -> float:
    """The largest absolute value; 0 without values."""
    return max(float(values.max(initial=0)), -float(values.min(initial=0)))


class ExactSums:
    """Sums of whole numbers over many batches; fails instead of overflowing."""

    def __init__(self, shape: tuple[int, ...]):
        self.values = np.zeros(shape, np.int64)
        self._bound = 0.0

    def add(self, values: np.ndarray, bound: float) -> None:
        """Add ``values``, none of which is beyond ``bound``."""
        self._bound += bound
        if self._bound >= 2.0**62:
            raise OverflowError("sums of vector components do not fit 64 bits; scale the vectors down")
        self.values += values.astype(np.int64)


def summed(rows: DataFrame, shape: tuple[int, ...], add: Callable[[ExactSums, pa.RecordBatch], None]) -> np.ndarray:
    """Add up what ``add`` puts into the sums for each batch of ``rows``, over all tasks.

    Each task sends every cell of its sums once, so what is shuffled depends on
    ``shape`` and the number of tasks, not on the number of rows. The result
    holds Python integers.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = ExactSums(shape)
        for batch in batches:
            add(sums, batch)
        flat = sums.values.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], names=["cell", "value"])

    found = rows.mapInArrow(part, "cell long, value long")
    total = np.full(int(np.prod(shape)), 0, object)
    for cell, value in found.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        total[cell] = int(value)
    return total.reshape(shape)
