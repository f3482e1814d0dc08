"""Quality of texts by the votes of similar labelled texts.

A text becomes a vector of term weights, and latent semantic analysis reduces
it to a few dimensions. Terms are runs of three bytes, hashed into a fixed
number of buckets: they describe the writing (words, markup, symbols, capitals)
in every language. One more term is the share of words that repeat the word
before them; it stands beside all other terms together, since a text that is
stuck on a word differs from a good one in little else. The labelled vectors
are few and bounded, so every task holds them all and computes exact cosines in
blocks: no index, no missed neighbour.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from affinity.llm.sampling import labelled_sample

BUCKETS = 2048
BLOCK = 256


def term_counts(data: bytes) -> np.ndarray:
    """Counts of the text's hashed runs of three bytes, then the share of repeated words."""
    counts = np.zeros(BUCKETS + 1, np.float32)
    if len(data) >= 3:
        a = np.frombuffer(data, np.uint8).astype(np.uint32)
        code = (a[:-2] << 16 | a[1:-1] << 8 | a[2:]) * np.uint32(2654435761)
        counts[:BUCKETS] = np.bincount(code >> np.uint32(21), minlength=BUCKETS)
    words = data.split()
    counts[BUCKETS] = sum(map(operator.eq, words, words[1:])) / max(1, len(words) - 1)
    return counts


@dataclass(frozen=True)
class QualityVotes:
    """Term weights, latent directions, and the labelled texts' unit vectors and labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weights) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The neighbours' labels, averaged by similarity; texts like no labelled one get the overall mean."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
        vote = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** 4
        total = vote.sum(axis=1)
        mean = float(self.labels.mean())
        return np.where(total > 1e-9, (vote * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-9), mean).clip(0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of weighted terms; the share of repeated words weighs as much as all other terms at most."""
    return _unit(np.hstack((_unit(np.log1p(counts[:, :BUCKETS]) * weights), counts[:, BUCKETS:])))


def fit_votes(
    docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 6000, dimensions: int = 64, neighbours: int = 15
) -> QualityVotes:
    """Fit the latent space on at most ``sample`` labelled texts, which then are the voters.

    The labels are read from ``labels`` (doc_id, ``label``: 1 for good, 0 for
    bad); NULL labels and labels of missing documents are ignored. Without
    any, every text scores 0.5.
    """
    count = pandas_udf(lambda texts: pd.Series([term_counts(t).tobytes() for t in texts]), "binary")
    rows = labelled_sample(docs, labels, label, sample).select("_key", count(F.col("text").cast("binary")).alias("terms"), "label").collect()
    rows.sort(key=lambda r: (r["_key"], r.label, bytes(r.terms)))
    if not rows:
        empty = np.zeros((0, 0), np.float32)
        return QualityVotes(np.zeros(BUCKETS, np.float32), empty, empty, np.zeros(0), neighbours)
    counts = np.stack([np.frombuffer(r.terms, np.float32) for r in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts[:, :BUCKETS] > 0).sum(axis=0))).astype(np.float32) + 0.1
    x = _weighted(counts, weights)
    # Truncated singular value decomposition by subspace iteration.
    basis = np.random.default_rng(7).standard_normal((x.shape[1], min(dimensions, len(rows)) + 8)).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    directions = (basis @ np.linalg.svd(x @ basis, full_matrices=False)[2].T)[:, :dimensions].astype(np.float32)
    return QualityVotes(weights, directions, _unit(x @ directions), np.array([r.label for r in rows], float), neighbours)


def quality_score(text: Column | str, votes: QualityVotes, spark) -> Column:
    """Score of each whole text from 0 to 1, higher for better; NULL counts as empty text."""
    shared = spark.sparkContext.broadcast(votes)

    @pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for batch in texts:
            parts = [
                model.score(np.stack([term_counts(t) for t in batch.iloc[i : i + BLOCK]])) for i in range(0, len(batch), BLOCK)
            ]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))
