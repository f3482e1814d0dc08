"""Find test items of benchmarks inside training texts.

The test items form an inverted index with BM25 weights, and every passage of
every text is a query against it. Weights are divided by the item's own best
score, so a score is the share of the item that the passage covers, 1 at most,
and one threshold serves long and short items.

Items lie in blocks, and each term knows its largest weight in a block. For
whole batches of passages these maxima are summed first; a passage whose
sums all stay below the threshold can match nothing and is done. The rest run
the block-max WAND search: it walks the posting lists together and skips
every item and block whose maxima cannot reach the threshold. What it retrieves
is verified by its five-word runs: a passage must hold both the item's question
and its answer or, where an item is one text, enough of that text as a whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from affinity.session import materialize

BLOCK = 4  # items; more where the table of block maxima would grow too large
MAXIMA = 16 << 20
SHINGLE = 5
_WORD = re.compile(r"[^\W_]+")
_END = 1 << 60


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; fewer words make one run."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


@dataclass(frozen=True)
class ItemCounts:
    """What term weights depend on: the number of items, their mean and largest length, and how many hold each word."""

    items: int
    mean: float
    longest: int
    spread: dict[str, int]


def count_items(texts: list[list[str]]) -> ItemCounts:
    lengths = [*map(len, texts)]
    return ItemCounts(len(texts), sum(lengths) / max(1, len(texts)), max([1, *lengths]), Counter(w for t in texts for w in set(t)))


@dataclass
class ItemIndex:
    """Postings (item, weight) by term, in the order of items, with each block's largest weight."""

    ids: list[int]
    questions: list[list[str]]
    answers: list[list[str]]
    counts: ItemCounts | None = None  # of all items, where the index holds only some
    k1: float = 1.2
    b: float = 0.75
    terms: dict[str, int] = field(default_factory=dict)
    postings: list[tuple[list[int], list[float]]] = field(default_factory=list)
    longest: int = 1

    def __post_init__(self) -> None:
        texts = [q + a for q, a in zip(self.questions, self.answers)]
        counts = [Counter(t) for t in texts]
        every = self.counts or count_items(texts)
        self.longest = every.longest
        self.terms = {w: i for i, w in enumerate(sorted({w for c in counts for w in c}))}
        self.postings = [([], []) for _ in self.terms]
        idf = {w: math.log(1 + (every.items - every.spread[w] + 0.5) / (every.spread[w] + 0.5)) for w in self.terms}
        for item, c in enumerate(counts):
            length = self.k1 * (1 - self.b + self.b * len(texts[item]) / max(every.mean, 1e-9))
            weights = {w: idf[w] * n * (self.k1 + 1) / (n + length) for w, n in c.items()}
            whole = sum(weights.values())
            for w, x in weights.items():
                items, values = self.postings[self.terms[w]]
                items.append(item)
                values.append(x / whole)
        self.block = max(BLOCK, -(-len(texts) * (len(self.terms) + 1) // MAXIMA))
        blocks = len(texts) // self.block + 1
        self.block_max = np.zeros((len(self.terms) + 1, blocks), np.float32)  # the last row is for unknown words
        for t, (items, values) in enumerate(self.postings):
            np.maximum.at(self.block_max[t], np.array(items) // self.block, values)
        self.term_max = self.block_max.max(axis=1, initial=0).tolist()

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Every item scoring at least ``threshold`` for these distinct terms, by block-max WAND."""
        lists = [[self.postings[t][0][0], 0, t] for t in terms]
        found = []
        while lists:
            lists.sort()
            bound, pivot = 0.0, -1
            for k, (_, _, t) in enumerate(lists):
                bound += self.term_max[t]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            block = item // self.block
            if sum(self.block_max[t, block] for _, _, t in lists[: pivot + 1]) < threshold - 1e-5:
                # No item up to the end of this block, or to the next list's item, can reach the threshold.
                goal = min((block + 1) * self.block, lists[pivot + 1][0] if pivot + 1 < len(lists) else _END)
                moving = lists[: pivot + 1]
            elif lists[0][0] == item:
                moving = lists[: pivot + 1]
                score = sum(self.postings[t][1][at] for _, at, t in moving)
                if score >= threshold:
                    found.append((item, score))
                goal = item + 1
            else:
                goal, moving = item, [x for x in lists[:pivot] if x[0] < item]
            for x in moving:
                items, at = self.postings[x[2]][0], x[1]
                while at < len(items) and items[at] < goal:
                    at += 1
                x[0], x[1] = (items[at], at) if at < len(items) else (_END, at)
            lists = [x for x in lists if x[0] != _END]
        return found

    def candidates(self, texts: list[list[str]], threshold: float) -> Iterator[tuple[int, int, int, list[tuple[int, float]]]]:
        """(text, first word, end word, items with scores) of passages with at least one item.

        Passages are twice as long as the longest item and start at every
        half, so each occurrence of an item lies in one of them whole.
        """
        step, unknown = self.longest, len(self.terms)
        for n, words in enumerate(texts):
            terms = np.fromiter(map(self.terms.get, words, repeat(unknown)), np.int32, len(words))
            known = np.flatnonzero(terms != unknown)
            if not len(known):
                continue
            # Distinct (half, term) pairs: a passage's sums are at most those of its two halves.
            pairs = np.unique((known // step) * (unknown + 1) + terms[known])
            half = pairs // (unknown + 1)
            first = np.flatnonzero(np.concatenate(([True], half[1:] != half[:-1])))
            sums = np.zeros((len(words) // step + 2, self.block_max.shape[1]), np.float32)
            sums[half[first]] = np.add.reduceat(self.block_max[pairs % (unknown + 1)], first, axis=0)
            for start in np.flatnonzero((sums[:-1] + sums[1:]).max(axis=1) >= threshold):
                part = np.unique(terms[start * step : (start + 2) * step])
                part = part[part != unknown]
                if self.block_max[part].sum(axis=0).max(initial=0) < threshold - 1e-5:
                    continue
                if found := self.search(part.tolist(), threshold):
                    yield n, int(start) * step, min(len(words), (int(start) + 2) * step), found

    def verify(self, words: list[str], item: int) -> tuple[float, float, float]:
        """Shares of the whole item's, the question's and the answer's shingles that these words hold; 1 for an empty part."""
        have = shingles(words)
        shares = []
        for part in (self.questions[item] + self.answers[item], self.questions[item], self.answers[item]):
            need = shingles(part)
            if 0 < len(part) < SHINGLE:
                hit = any(words[i : i + len(part)] == part for i in range(len(words) - len(part) + 1))
                shares.append(float(hit))
            else:
                shares.append(len(need & have) / len(need) if need else 1.0)
        return shares[0], shares[1], shares[2]


def split_item(words: list[str]) -> tuple[list[str], list[str]]:
    """Question and answer of an item given as one text: the answer is the last quarter, five words or more."""
    cut = len(words) - max(SHINGLE, len(words) // 4)
    return (words[:cut], words[cut:]) if cut > 0 else ([], words)


def _spread_of_words(items: DataFrame, columns: list[str]) -> Callable[[set[str]], ItemCounts]:
    """Counts over all items, to be looked up for the words of some."""
    split = pandas_udf(lambda texts: texts.map(words_of), "array<string>")
    words = materialize(items.select(split(F.concat_ws(" ", *columns)).alias("words")).where("size(words) > 0"), "items")
    held = materialize(words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count(), "words")
    total, mean, longest = words.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()

    def look_up(some: set[str]) -> ItemCounts:
        asked = items.sparkSession.createDataFrame([(w,) for w in sorted(some)], "word string")
        return ItemCounts(total, mean or 0.0, longest or 1, dict(map(tuple, held.join(asked, "word").collect())))

    return look_up


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, index_bytes: int = 8 << 20
) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for each text and item it holds.

    ``docs`` has (doc_id, text), ``items`` (item_id, text) or (item_id, question,
    answer). An item is in a text if a passage scores at least ``threshold`` and
    holds at least ``overlap`` of the question's and of the answer's five-word
    shingles; the best passage is reported. Where the items are one text, their
    last quarter is only taken for the answer, so a passage with ``overlap`` of
    the whole item's shingles is enough, whichever part a changed word is in. Letter case and punctuation do not
    matter. NULL and blank texts and items match nothing.

    The index is sent to every task. Items of more than ``index_bytes`` of
    text are split by hash into as many indexes, searched one after another. The
    weights are those of one index over all items, so the scores are the same.
    """
    has_parts = "answer" in items.columns
    columns = ["question", "answer"] if has_parts else ["text"]
    items = items.select("item_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    size = items.agg(F.sum(sum(F.octet_length(c) for c in columns))).first()[0] or 0
    pieces = -(-size // index_bytes)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    out = None
    spread = _spread_of_words(items, columns) if pieces > 1 else None
    for piece in range(max(1, pieces)):
        rows = items.where(F.pmod(F.xxhash64(*columns), F.lit(max(1, pieces))) == piece).collect()
        parts = {}
        for r in sorted(rows, key=lambda r: (r.item_id is None, r.item_id)):
            q, a = (words_of(r.question), words_of(r.answer)) if has_parts else split_item(words_of(r.text))
            if q or a:
                parts[len(parts)] = (r.item_id, q, a)
        ids, questions, answers = (list(x) for x in zip(*parts.values())) if parts else ([], [], [])
        counts = spread({w for t in (*questions, *answers) for w in t}) if spread else None
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(ids, questions, answers, counts))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                best: dict[tuple, tuple] = {}
                keys = batch["doc_id"].tolist()
                for n, text in enumerate(batch["text"]):
                    words = words_of(text)
                    for _, start, end, found in index.candidates([words], threshold):
                        for item, score in found:
                            whole, *shares = index.verify(words[start:end], item)
                            if min(shares) >= overlap or (not has_parts and whole >= overlap):
                                at = (n, item)
                                best[at] = max(best.get(at, (0,)), (score, *shares))
                yield pd.DataFrame(
                    [(keys[n], index.ids[item], *found) for (n, item), found in best.items()],
                    columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        kind = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
        found = texts.mapInPandas(search, f"doc_id {kind[0]}, item_id {kind[1]}, score double, question_overlap double, answer_overlap double")
        out = found if out is None else out.union(found)
    return out
