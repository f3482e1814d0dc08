"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are kept in blocks of consecutive ids. For each component a block
knows its largest and smallest value, which bound any score in the block.
Every query visits the blocks from the highest bound downwards and stops when
the next bound is below its k-th best score so far. Nothing is
approximated: a block left out cannot hold a better vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.vectors import EXACT, largest, matrix, same_width
from affinity.session import materialize

BLOCK = 512
LOWEST = -np.iinfo(np.int64).max


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by the fastest arithmetic that is exact for their size."""
    bound = vectors.shape[1] * largest(queries) * largest(vectors)
    if bound < EXACT:
        kind = np.float32 if bound < 1 << 24 else np.float64
        return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
    return queries @ vectors.T  # right whenever the true value fits: see fits_long


def fits_long(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Which of the inner products fit a long; where they are close to the limit they count as too large."""
    return np.abs(queries.astype(float) @ vectors.astype(float).T) < 2.0**63 * (1 - 1e-9)


class Blocks:
    """Integer vectors by id, in blocks with their bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.starts = np.arange(0, len(ids), BLOCK)
        self.high = np.maximum.reduceat(self.vectors, self.starts, axis=0).astype(float)
        self.low = np.minimum.reduceat(self.vectors, self.starts, axis=0).astype(float)
        self.scored = 0  # blocks compared with a query

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No score of a block exceeds these, rounding included."""
        queries = queries.astype(float)
        slack = 1e-12 * (np.abs(queries) @ np.maximum(np.abs(self.high), np.abs(self.low)).T)
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T + slack

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query position, id, score) of each query's k best rows of other ids, ties to the smaller id."""
        bounds = self.bounds(queries)
        visit = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), LOWEST)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        active = np.arange(len(queries))
        for turn in range(len(self.starts)):
            ahead = bounds[active, visit[active, turn]]
            active = active[ahead >= scores[active, -1]]  # an equal score may still win by its id
            if not len(active):
                break
            block_of = visit[active, turn]
            self.scored += len(active)
            for block in np.unique(block_of):
                rows = active[block_of == block]
                part = slice(self.starts[block], self.starts[block] + BLOCK)
                found = products(queries[rows], self.vectors[part])
                near = np.broadcast_to(self.ids[part], found.shape)
                own = near == query_ids[rows, None]
                if queries.shape[1] * largest(queries[rows]) * largest(self.vectors[part]) >= 2.0**62:
                    if not (fits_long(queries[rows], self.vectors[part]) | own).all():
                        raise OverflowError("an inner product does not fit a long; scale the vectors down")
                found = np.where(own, LOWEST, found)
                better = (found >= scores[rows, -1:]).any(axis=1)
                rows, found, near = rows[better], found[better], near[better]
                # Ids ascend within a block and the sort is stable, so of equal scores the smaller ids stay.
                top = np.argsort(-found, axis=1, kind="stable")[:, :k]
                found, near = np.take_along_axis(found, top, 1), np.take_along_axis(near, top, 1)
                found, near = np.hstack((scores[rows], found)), np.hstack((ids[rows], near))
                best = np.lexsort((near, -found), axis=1)[:, :k]
                scores[rows], ids[rows] = np.take_along_axis(found, best, 1), np.take_along_axis(near, best, 1)
        where, rank = np.nonzero(scores > LOWEST)
        return where, ids[where, rank], scores[where, rank]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, part_rows: int = 131_072) -> DataFrame:
    """(query_id, rank, vec_id, score) for rows (vec_id, vector: array of long).

    Queries are the rows where ``is_query`` holds; they meet all rows with
    another id. The rows are dealt to parts of about ``part_rows`` vectors or
    fewer, each in one task; the queries follow them in batches, so a task holds
    one part and one batch. Rows without id or vector take no part; of
    rows with equal ids the smallest vector counts. Missing components of
    shorter vectors count as 0. A score that does not fit a long fails the job.
    """
    known = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows, width = same_width(materialize(known.withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors"))
    total = rows.count()
    parts = max(1, -(-total // part_rows), min(vectors.sparkSession.sparkContext.defaultParallelism, total // (4 * BLOCK)))
    # Ranges of ids, found from the ids themselves; each query is sent to every part.
    cuts = rows.select(F.percentile_approx("vec_id", [i / parts for i in range(1, parts)], 10_000)).first()[0] if parts > 1 else []
    part = F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<long>"), lambda c: c < F.col("vec_id"))) if cuts else F.lit(0)
    targets = rows.select(part.alias("part"), F.lit(False).alias("asks"), "vec_id", "vector")
    asking = rows.where("is_query").select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, blocks, at = [], None, None
        for batch in batches:
            numbers, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            ids, x = batch.column(2).to_numpy(), matrix(batch.column(3), width)
            for number in np.unique(numbers):
                if number != at:
                    held, blocks, at = [], None, number
                own = numbers == number
                if (own & ~asks).any():
                    held.append((ids[own & ~asks], x[own & ~asks]))
                if (own & asks).any() and (held or blocks):
                    blocks = blocks or Blocks(*(np.concatenate(h) for h in zip(*held)))
                    held = []
                    where, found, scores = blocks.search(ids[own & asks], x[own & asks], k)
                    columns = [pa.array(ids[own & asks][where]), pa.array(found), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    dealt = targets.union(asking).repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", "asks")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
