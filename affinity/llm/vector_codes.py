"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are learned by rounds of exact k-means in whole numbers. The vectors
are sorted along a Hilbert curve and kept in flat blocks, so the vectors of a block lie
close together. A block stores the smallest box around each part of its
vectors, and their sums. In a round, the distances between box and entries show
which entries can be nearest to any vector of the block; only these are compared
with its vectors. If one entry is left, the block's sums stand for its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from affinity.llm.vectors import EXACT, ExactSums, largest, matrix, same_width, summed
from affinity.session import materialize

BLOCK = 128
CURVE_DIMENSIONS = 8
CURVE_BITS = 7


def curve_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of small whole numbers along a Hilbert curve (Skilling's transform)."""
    axes = [c.astype(np.int64) for c in cells.T]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i, axis in enumerate(axes):
            swap = np.where(axis & q, 0, (axes[0] ^ axis) & (q - 1))
            axes[0] = axes[0] ^ np.where(axis & q, q - 1, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(axes[-1] & q, q - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turn) >> b & 1
    return place


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Entries, ascending, that may be nearest to some point of the box: no other entry is nearer to all of it."""
    low, high, entries = low.astype(float), high.astype(float), entries.astype(float)
    nearest = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=1)
    farthest = (np.maximum(entries - low, high - entries) ** 2).sum(axis=1)
    return np.flatnonzero(nearest <= farthest.min() * (1 + 1e-9))


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the smallest of equal ones, and the squared distance; both exact."""
    exact = 4 * vectors.shape[1] * max(largest(vectors), largest(entries), 1.0) ** 2 < EXACT
    vectors, entries = vectors.astype(float if exact else object), entries.astype(float if exact else object)
    away = (entries**2).sum(axis=1) - 2 * vectors.dot(entries.T)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(best)), best] + (vectors**2).sum(axis=1)


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and position within the part, as whole numbers."""

    entries: np.ndarray

    def lists(self, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """(part, its positions in a vector, the entries that can be nearest within the box)."""
        width = self.entries.shape[2]
        for part, entries in enumerate(self.entries):
            own = slice(part * width, (part + 1) * width)
            yield part, own, shortlist(low[own], high[own], entries)

    def encode(self, block: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of each part of each vector, and the summed squared distances."""
        codes, error = np.zeros((len(block), len(self.entries)), np.uint8), np.zeros(len(block), object)
        for part, own, near in self.lists(low, high):
            place, away = nearest_entries(block[:, own], self.entries[part, near])
            codes[:, part] = near[place]
            error += away.astype(object)
        return codes, error

    def digest(self) -> str:
        """SHA-256 of all entries as decimal numbers, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _curve_order(vectors: DataFrame) -> DataFrame:
    """Rows sorted along the curve within tasks, and dealt to tasks by ranges of it.

    The curve runs through the components that spread the most. Equal vectors
    are dealt by a hash of the whole row, so a common one does not fill a task.
    """
    value = F.posexplode("vector").alias("position", "value")
    spread = vectors.select(value).groupBy("position").agg(F.min("value").alias("low"), F.max("value").alias("high")).collect()
    wide = sorted(spread, key=lambda r: (r.low - r.high, r.position))[:CURVE_DIMENSIONS]

    @pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        share = [(c.to_numpy(float) - r.low) / max(1, r.high - r.low) for c, r in zip(columns, wide)]
        return pd.Series(curve_position(np.column_stack(share).clip(0, 1) * ((1 << CURVE_BITS) - 1), CURVE_BITS))

    key = place(*[F.col("vector")[r.position] for r in wide]) if wide else F.lit(0)
    dealt = vectors.select(F.struct(*vectors.columns).alias("all"), key.alias("place"), F.xxhash64(*vectors.columns).alias("deal"))
    return dealt.repartitionByRange("place", "deal").sortWithinPartitions("place", "deal").select("all.*")


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Flat blocks (rows: the other columns of each vector; flat: the vectors; low, high, sums)."""
    others = [c for c in vectors.columns if c != "vector"]
    rows = vectors.select(F.struct(*others).alias("row"), "vector")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, n = matrix(batch.column(1), width), batch.num_rows
            starts = np.arange(0, n, BLOCK)
            exact = BLOCK * largest(x) < 2.0**62
            sums = np.add.reduceat(x if exact else x.astype(object), starts, axis=0)
            lists = lambda m: pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * width, pa.array(m.ravel(), pa.int64()))
            ends = np.append(starts, n).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(ends, batch.column(0)),
                    pa.ListArray.from_arrays(ends * width, pa.array(x.ravel())),
                    *map(lists, (np.minimum.reduceat(x, starts, axis=0), np.maximum.reduceat(x, starts, axis=0), sums)),
                ],
                names=["rows", "flat", "low", "high", "sums"],
            )

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(cut, f"rows array<{row}>, flat array<long>, low array<long>, high array<long>, sums array<long>")


def _read_blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple]:
    """(vectors, low, high, sums) of each block."""
    columns = [batch.column(batch.schema.get_field_index(c)) for c in ("flat", "low", "high", "sums")]
    for values in zip(*columns):
        flat, low, high, sums = (v.values.to_numpy() for v in values)
        yield flat.reshape(-1, width), low, high, sums


def _improved(blocks: DataFrame, books: Codebooks, width: int) -> Codebooks:
    """The codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, entries, size = books.entries.shape
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def assign(total: ExactSums, batch: pa.RecordBatch) -> None:
        for x, low, high, whole in _read_blocks(batch, width):
            gain = np.zeros((parts, entries, size + 1), np.int64)
            for part, own, near in shared.value.lists(low, high):
                if len(near) == 1:
                    gain[part, near[0]] = [*whole[own], len(x)]
                else:
                    place, _ = nearest_entries(x[:, own], shared.value.entries[part, near])
                    np.add.at(gain[part], near[place], np.column_stack((x[:, own], np.ones(len(x), np.int64))))
            total.add(gain, len(x) * (largest(x) + 1))

    sums = summed(blocks.drop("rows"), (parts, entries, size + 1), assign)  # the last position counts the parts
    new = books.entries.copy()
    for part, entry in zip(*np.nonzero(sums[:, :, size])):
        new[part, entry] = [s // sums[part, entry, size] for s in sums[part, entry, :size]]
    return Codebooks(new)


def compress(vectors: DataFrame, key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks they refer to.

    ``vectors`` has a column vector (array of long, no NULLs) and any others,
    which are returned with ``code`` (a byte per part) and ``error`` (squared distance
    from the vector that the code stands for). The codebooks start from the
    vectors with the smallest keys, at most 256; with fewer vectors they have
    fewer entries. Vectors of different length are filled up with zeros, and so is the
    last part. Equal distances go to the entry with the lower index. An error
    that does not fit a long fails the job. An empty table has no codes.
    """
    spark = vectors.sparkSession
    vectors, width = same_width(vectors, multiple=parts)
    others = [c for c in vectors.columns if c != "vector"]
    first = [r.vector for r in vectors.orderBy(F.col(key).asc_nulls_last(), "vector").select(key, "vector").limit(min(entries, 256)).collect()]
    books = Codebooks(np.array(first, np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2))
    blocks = materialize(_blocks(_curve_order(vectors), width), "blocks")
    for _ in range(rounds if first else 0):
        books = _improved(blocks, books, width)
    shared = spark.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.encode(x, low, high) for x, low, high, _ in _read_blocks(batch, width)]
            if found:
                codes, errors = (np.concatenate(f) for f in zip(*found))
                rows = batch.column(0).flatten()
                columns = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array([int(e) for e in errors], pa.int64())]
                yield pa.RecordBatch.from_arrays([rows, *columns], names=["row", "code", "error"])

    row = vectors.select(F.struct(*others).alias("row")).schema["row"].dataType.simpleString()
    coded = blocks.mapInArrow(encode, f"row {row}, code binary, error long")
    return coded.select(*[F.col("row")[c].alias(c) for c in others], "code", "error"), books
