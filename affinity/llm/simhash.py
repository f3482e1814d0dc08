"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits, each the majority vote of the text's shingle
hashes, so similar texts differ in few bits. Fingerprints form a binary trie.
The join walks pairs of its nodes downwards together, adds up the bits in
which the two branches differ, and gives up a pair as soon as they are too
many.

The trie is cut up for the cluster as follows. Split the bits into more blocks
than may differ: then two linked fingerprints agree in some blocks. For each
choice of agreeing blocks the trie is built with these blocks on top, and each
of its subtrees below them is joined with itself in one task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from affinity.llm.components import connected_components
from affinity.session import materialize

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PAIRS = 1 << 18


def simhash(data: bytes, words: int) -> int:
    """Signed 64-bit fingerprint over shingles of ``words`` words, repeats included; 0 without words.

    Words are runs of non-blank characters with A-Z lower-cased, joined by
    one blank; a text of fewer words is one shingle. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes (seed 42).
    """
    tokens = data.lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42)), np.uint64, n)
    octets = hashes.view(np.uint8).reshape(n, 8)
    if n < 400:
        ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, words: int = 4) -> Column:
    """``simhash`` of whole texts; NULL counts as empty text."""

    @pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    return compute(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))


def _blocks(count: int) -> list[tuple[int, int]]:
    """``count`` ranges (first bit, bits) that cover the 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in itertools.pairwise(edges)]


def _on_top(prints: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """The fingerprints with their blocks in this order, the first one highest."""
    out = np.zeros_like(prints)
    for first, bits in order:
        out = (out << np.uint64(bits)) | ((prints >> np.uint64(first)) & np.uint64((1 << bits) - 1))
    return out


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all that ``a`` and ``b`` link, one by one, the smallest label among them."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (up := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = up
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def trie_links(keys: np.ndarray, top: int, budget: int) -> np.ndarray:
    """For sorted distinct ``keys``, the position of the first key each is linked to, directly or through others.

    Keys are linked if their first ``top`` bits agree and at most ``budget``
    others differ. A node of the trie is a range of ``keys``. Node pairs are
    handled in groups, depth first; a pair is dropped when too many bits
    differ, or when all below it is connected already, so a dense
    group of near copies costs far less than its number of pairs.
    """
    n = len(keys)
    labels = np.arange(n)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] >> np.uint64(64 - top) != keys[:-1] >> np.uint64(64 - top)))) if n else labels
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    todo = [(64 - top, np.column_stack((starts, ends, starts, ends, np.zeros_like(starts)))[many])]
    runs = np.arange(n)
    while todo:
        left, pairs = todo.pop()  # left: bits still to compare
        if len(pairs) > _PAIRS:
            half = len(pairs) // 2
            todo += [(left, pairs[half:]), (left, pairs[:half])]
            continue
        a, a_end, b, b_end, differ = pairs.T
        joined = (runs[a] == runs[a_end - 1]) & (runs[b] == runs[b_end - 1]) & (labels[a] == labels[b])
        pairs = pairs[~joined]
        a, a_end, b, b_end, differ = pairs.T
        near = differ + left <= budget  # whatever lies below is linked: one link from each leaf will do
        single = (a_end - a == 1) & (b_end - b == 1)
        close = single & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        ends_here = near & ~single
        linked = [(a[close], b[close])]
        for lo, hi, other in ((a, a_end, b), (b, b_end, a)):
            sizes = (hi - lo)[ends_here]
            if len(sizes):
                leaf = np.repeat(lo[ends_here] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
                linked.append((leaf, np.repeat(other[ends_here], sizes)))
        x, y = (np.concatenate(c) for c in zip(*linked))
        if len(x):
            _merge(labels, x, y)
            runs = np.cumsum(np.concatenate(([0], labels[1:] != labels[:-1])))
        pairs = pairs[~(near | single)]
        if not len(pairs):
            continue
        a, a_end, b, b_end, differ = pairs.T
        bit = np.uint64(left - 1)
        split = lambda lo, hi: np.clip(np.searchsorted(keys, ((keys[lo] >> bit) | np.uint64(1)) << bit), lo, hi)
        a_mid, b_mid = split(a, a_end), split(b, b_end)
        same = a == b
        children = np.concatenate(
            [
                np.column_stack((a, a_mid, b, b_mid, differ)),
                np.column_stack((a_mid, a_end, b_mid, b_end, differ)),
                np.column_stack((a, a_mid, b_mid, b_end, differ + 1)),
                np.column_stack((a_mid, a_end, b, b_mid, differ + 1))[~same],
            ]
        )
        c, c_end, d, d_end, differ = children.T
        alive = (c_end > c) & (d_end > d) & (differ <= budget) & ~((c == d) & (c_end - c == 1))
        if alive.any():
            todo.append((left - 1, children[alive]))
    return labels


def _choices(count: int, budget: int) -> list[tuple[int, ...]]:
    return list(itertools.combinations(range(count), count - budget))


def _block_count(prints: int, budget: int) -> int:
    """The fewest blocks for which a subtree holds a few thousand evenly spread fingerprints at most."""
    count = budget + 1
    while count < 2 * budget + 2 and prints / 2 ** (64 * (count - budget) // count) > 4096:
        count += 1
    return count


def fingerprint_links(prints: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) at most ``budget`` bits apart.

    Not every pair within reach is listed, but each is connected through the links.
    """
    count = _block_count(prints.count(), budget)
    blocks, choices = _blocks(count), _choices(count, budget)

    def bits_of(choice: tuple[int, ...]) -> int:
        mask = sum(((1 << bits) - 1) << first for first, bits in (blocks[i] for i in choice))
        return mask - (1 << 64) if mask >> 63 else mask

    copies = prints.select(
        "print",
        F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(bits_of(c))).alias("top")) for k, c in enumerate(choices)])).alias("at"),
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"choice": [], "print": []}, dtype="int64")])
        for k, part in rows.groupby("choice")["print"]:
            chosen = choices[int(k)]
            order = [blocks[i] for i in (*chosen, *(i for i in range(count) if i not in chosen))]
            prints = part.to_numpy("int64").view(np.uint64)
            keys = _on_top(prints, order)
            sort = np.argsort(keys)
            labels = trie_links(keys[sort], sum(b for _, b in order[: len(chosen)]), budget)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            found = prints[sort].view(np.int64)
            yield pd.DataFrame({"a": found[moved], "b": found[labels[moved]]})

    return copies.repartition("at.choice", "at.top").select("at.choice", "print").mapInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, budget: int = 4) -> DataFrame:
    """(key, print, component_id) per row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``budget`` bits;
    component_id is the smallest key that can be reached over links, the
    row's own included. NULL and blank texts have fingerprint 0 and are linked
    like any other. NULL keys never name a component unless it has no other.
    """
    marked = materialize(docs.select(F.col(key).alias("_key"), fingerprint(text, words).alias("print")), "fingerprints")
    prints = materialize(marked.groupBy("print").agg(F.min("_key").alias("lowest")), "fingerprints")
    roots = connected_components(fingerprint_links(prints.select("print"), budget))
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").select("print", "lowest", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    classes = rooted.join(named.withColumnRenamed("root", "_root"), F.col("root") == F.col("_root")).select(F.col("print").alias("_print"), "component_id")
    return marked.join(classes, F.col("print") == F.col("_print")).select(F.col("_key").alias(key), "print", "component_id")
