"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other, and each model also sees
the probabilities of the categories before it. When a model is trained, those
probabilities come from models that did not see the text (out-of-fold
predictions): a model's confidence in its own training texts would mislead
the next one.

Labels say only whether a text is toxic. The finer categories are the kinds of
toxic text that the labelled ones show: groups of telling terms that tend to
occur together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from affinity.llm.sampling import labelled_sample

BUCKETS = 1 << 18
_BREAKS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

_STEMS = (4, 5, 6, 7)


def terms(data: bytes) -> np.ndarray:
    """Sorted buckets of the text's distinct words and of the longer words' stems, ASCII letters lower-cased.

    Stems are the first bytes of a word that goes on after them: they carry
    what an insult's endings and compounds have in common.
    """
    found = set(data.translate(_BREAKS).lower().split())
    long = [w for w in found if len(w) > _STEMS[0]]
    for n in _STEMS:
        found.update([w[:n] + b"-" for w in long if len(w) > n])
    return np.unique(np.fromiter(map(zlib.crc32, found), np.uint32, len(found)) % BUCKETS).astype(np.int32)


@dataclass
class _Texts:
    """Texts as rows of a sparse matrix: ``index`` holds their terms, ``lengths`` how many each has."""

    index: np.ndarray
    lengths: np.ndarray
    width: int = BUCKETS

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(weights[self.index], dtype=float)))
        ends = np.cumsum(self.lengths)
        return sums[ends] - sums[ends - self.lengths]

    def sum_of(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.index, np.repeat(rows, self.lengths), self.width)

    def pick(self, chosen: np.ndarray) -> _Texts:
        return _Texts(self.index[np.repeat(chosen, self.lengths)], self.lengths[chosen], self.width)

    def only(self, chosen: np.ndarray) -> _Texts:
        """The same texts with the ``chosen`` terms alone, numbered in that order."""
        place = np.full(self.width, -1)
        place[chosen] = np.arange(len(chosen))
        index = place[self.index]
        ends = np.cumsum(self.lengths)
        kept = np.concatenate(([0], np.cumsum(index >= 0)))
        return _Texts(index[index >= 0], kept[ends] - kept[ends - self.lengths], len(chosen))


def _stack(found: list[np.ndarray]) -> _Texts:
    return _Texts(np.concatenate([*found, np.zeros(0, np.int32)]).astype(np.int32), np.array([len(f) for f in found], int))


def term_odds(x: _Texts, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of how much likelier each term is in texts marked 1 than in the others, and its standard error."""
    yes, no = x.sum_of(y) + 0.3, x.sum_of(1 - y) + 0.3
    return np.log(yes / (y.sum() + 0.6)) - np.log(no / ((1 - y).sum() + 0.6)), np.sqrt(1 / yes + 1 / no)


def toxic_kinds(x: _Texts, toxic: np.ndarray, kinds: int = 4, rounds: int = 20) -> np.ndarray:
    """Which of the toxic texts belong to which kind: a column of 0 or 1 per kind.

    The telling terms are those at least half as telling as the best one. Each is
    described by the toxic texts it occurs in, and terms with similar texts are
    put together (k-means by cosine). A toxic text is of every kind whose terms it
    holds, so it may be of several kinds or of none.
    """
    marks = np.zeros((len(toxic), kinds))
    odds, error = term_odds(x, toxic)
    weight = np.where(x.sum_of(toxic) >= 3, odds / error, 0)
    telling = np.flatnonzero((weight > 0) & (weight >= weight.max() / 2))
    bad = x.pick(toxic > 0).only(telling)
    holds = np.zeros((len(telling), len(bad.lengths)), np.float32)
    holds[bad.index, np.repeat(np.arange(len(bad.lengths)), bad.lengths)] = 1
    if len(telling) < kinds:
        return marks
    unit = holds / np.linalg.norm(holds, axis=1, keepdims=True)
    chosen = [int(weight[telling].argmax())]
    while len(chosen) < kinds:
        chosen.append(int((unit @ unit[chosen].T).max(axis=1).argmin()))
    centres = unit[chosen]
    for _ in range(rounds):
        kind = (unit @ centres.T).argmax(axis=1)
        sums = np.stack([unit[kind == k].sum(axis=0) for k in range(kinds)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    marks[toxic > 0] = np.stack([holds[kind == k].any(axis=0) for k in range(kinds)], axis=1)
    return marks


@dataclass
class LinearModel:
    """Logistic regression on terms, earlier probabilities and a constant."""

    terms: np.ndarray
    earlier: np.ndarray
    constant: float

    def probability(self, x: _Texts, earlier: np.ndarray) -> np.ndarray:
        z = x.dot(self.terms) + earlier @ self.earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(x: _Texts, earlier: np.ndarray, y: np.ndarray, rounds: int = 60, penalty: float = 3e-3) -> LinearModel:
    """Logistic regression whose terms are scaled by how much likelier they are in one class than in the other.

    The scale keeps the few telling terms of a long text from drowning in the
    many that say nothing. Terms in fewer than three texts, and those whose
    difference is within its standard error, are left out. Full-batch gradient
    steps, each weight's divided by the size of its past gradients.
    """
    n = max(1, len(y))
    odds, error = term_odds(x, y)
    chosen = np.flatnonzero((x.sum_of(np.ones(len(y))) >= 3) & (np.abs(odds) > error))
    x, tilt, width = x.only(chosen), odds[chosen], len(chosen)
    w = np.zeros(width + earlier.shape[1] + 1)
    mean = min(max(float(y.mean()) if len(y) else 0.0, 1e-3), 1 - 1e-3)
    w[-1] = np.log(mean / (1 - mean))
    slow, scale = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, rounds + 1 if len(y) else 1):
        off = LinearModel(w[:width] * tilt, w[width:-1], w[-1]).probability(x, earlier) - y
        step = np.concatenate((x.sum_of(off) * tilt, earlier.T @ off, [off.sum()])) / n
        step[:-1] += penalty * w[:-1]
        slow = 0.9 * slow + 0.1 * step
        scale = 0.98 * scale + 0.02 * step**2
        w -= 0.1 * slow / (1 - 0.9**k) / (np.sqrt(scale / (1 - 0.98**k)) + 1e-4)
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = w[:width] * tilt
    return LinearModel(weights, w[width:-1], float(w[-1]))


@dataclass
class ToxicityChain:
    """Models by category, in the order they are applied."""

    categories: tuple[str, ...]
    models: list[LinearModel]

    def probabilities(self, x: _Texts) -> np.ndarray:
        found = np.zeros((len(x.lengths), 0))
        for model in self.models:
            found = np.column_stack((found, model.probability(x, found)))
        return found


def fit_chain(x: _Texts, y: np.ndarray, categories: tuple[str, ...], folds: int = 3) -> ToxicityChain:
    """Train the models in order; ``y`` has a column of 0 or 1 per category."""
    fold = np.arange(len(y)) % folds
    earlier, models = np.zeros((len(y), 0)), []
    for k in range(len(categories)):
        models.append(fit_linear(x, earlier, y[:, k]))
        if k == len(categories) - 1:
            break
        unseen = np.zeros(len(y))
        for f in range(folds):
            out = fold == f
            part = fit_linear(x.pick(~out), earlier[~out], y[~out, k])
            unseen[out] = part.probability(x.pick(out), earlier[out])
        earlier = np.column_stack((earlier, unseen))
    return ToxicityChain(categories, models)


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 8000, kinds: int = 4) -> ToxicityChain:
    """Learn the categories kind_1, kind_2, ... and toxic, in this order, from at most ``sample`` labelled texts.

    ``labels`` says only whether a text is toxic; the kinds come from the toxic
    texts themselves (``toxic_kinds``). Without labels no text is found toxic.
    """
    tokens = pandas_udf(lambda texts: pd.Series([terms(t).tobytes() for t in texts]), "binary")
    rows = labelled_sample(docs, labels, label, sample).select("_key", tokens(F.col("text").cast("binary")).alias("terms"), "label").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r["_key"]).encode()), r["_key"], r.label, bytes(r.terms)))
    x = _stack([np.frombuffer(r.terms, np.int32) for r in rows])
    toxic = np.array([r.label for r in rows], float)
    names = tuple(f"kind_{k + 1}" for k in range(kinds))
    return fit_chain(x, np.column_stack((toxic_kinds(x, toxic, kinds), toxic)), (*names, "toxic"))


def toxicity(text: Column | str, chain: ToxicityChain, spark) -> Column:
    """Probability of each category for whole texts, as a struct; NULL counts as empty text."""
    shared = spark.sparkContext.broadcast(chain)

    @pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in texts:
            yield pd.DataFrame(model.probabilities(_stack([terms(t) for t in batch])), columns=list(model.categories))

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))
