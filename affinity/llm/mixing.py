"""Mix sources to target weights: how often each document is taken.

Every document of a source should be taken target / source size times. That
number is rarely whole, so its fraction is rounded by the pivotal method: two
documents at a time, one's fraction rises and the other's falls by the same
number of words until one of them is whole; chance decides which way, so that
every document keeps its expected share. The words taken never change on the
way, except for one document at the very end.

Documents are rounded in groups of bounded size. Each group leaves at most one
document undecided; these form new groups, and so on up to one per source.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import materialize

WEIGHTS = (5, 2, 1)


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """(source, documents, source_size, target) for each source of rows (source, size).

    Sources in code point order, NULL last, get ``weights`` in turn and share
    the total size accordingly. No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight. The table has a row per
    source, not per document.
    """
    totals = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    sources = materialize(totals.withColumn("weight", weight), "sources")
    cap, whole = most * F.col("source_size"), sources.agg(F.sum("source_size")).first()[0] or 0
    # Each round fixes the sources whose share reaches the cap. The share per weight only grows.
    share, fixed = 0.0, -1
    while True:
        full = F.col("weight") * share >= cap
        now, held, open_weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if now == fixed or not open_weight:
            break
        fixed, share = now, (whole - held) / open_weight
    return sources.select("source", "documents", "source_size", F.least(cap, F.col("weight") * share).alias("target"))


def round_pairs(fractions: np.ndarray, sizes: np.ndarray, seed: int) -> tuple[np.ndarray, int]:
    """Round ``fractions`` (between 0 and 1) to 0 or 1 and keep the sum of fraction times size.

    At most one stays fractional; its position is returned, or -1.
    """
    out, chance = fractions.astype(float).tolist(), np.random.default_rng(seed).random(len(fractions)).tolist()
    size = sizes.tolist()
    held = -1
    for i in range(len(out)):
        if not 0 < out[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = out[held] * size[held], out[i] * size[i]
        up, down = min(size[held] - a, b), min(a, size[i] - b)  # words that can move to the held one, and from it
        moved = up if chance[i] * (up + down) < down else -down
        if moved == size[held] - a or moved == -a:
            out[held], out[i], whole = float(moved > 0), (b - moved) / size[i], held
        else:
            out[held], out[i], whole = (a + moved) / size[held], float(moved < 0), i
        if whole == held:
            held = i
        if not 1e-12 < out[held] < 1 - 1e-12:
            out[held], held = float(round(out[held])), -1
    return np.array(out), held


def copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, group: int = 20_000, seed: int = 17) -> DataFrame:
    """Rows (row_key, draw, source, size) with source_size, target and copies, the times each is taken.

    No document is taken more than ``most`` times. Documents of size 0 add
    nothing and are not taken. Chance depends only on ``draw``, a number that
    identifies the document, and on the table, so reruns agree.
    """
    targets = source_targets(sized, weights, most)
    rate = F.when((F.col("size") > 0) & (F.col("source_size") > 0), F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("rate", F.least(rate, F.lit(float(most))))
        .select(
            "row_key", "draw", "size", "source_size", "target",
            F.floor("rate").cast("int").alias("copies"),
            (F.col("rate") - F.floor("rate")).alias("fraction"),
            F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("unnamed"),
            F.pmod(F.xxhash64("draw", F.lit(seed)), F.ceil(F.col("documents") / group)).alias("part"),
        )
    )

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw"], ascending=[False, True], ignore_index=True)
        named = f"{seed}:{rows['source'][0]}:{rows['unnamed'][0]}:{rows['part'][0]}:{len(rows)}"
        whole, left = round_pairs(rows["fraction"].to_numpy(), rows["size"].to_numpy(), zlib.crc32(named.encode()))
        rows["fraction"] = 0.0
        if left >= 0:
            rows.loc[left, "fraction"] = whole[left]
            whole[left] = 0
        rows["copies"] += whole.astype("int32")
        return rows

    keys = ("source", "unnamed", "part")
    open_ones = F.col("fraction") > 0
    rows = materialize(rows.groupBy(*keys).applyInPandas(settle, rows.schema), "rounded")
    done = rows.where(~open_ones)
    rest = rows.where(open_ones)
    while (parts := rest.agg(F.max("part")).first()[0]) is not None and parts > 0:
        up = rest.withColumn("part", F.floor(F.col("part") / 1000).cast(rows.schema["part"].dataType))
        rows = materialize(up.groupBy(*keys).applyInPandas(settle, up.schema), "rounded")
        done, rest = done.union(rows.where(~open_ones)), rows.where(open_ones)
    # One document per source is still open. Its fraction already is the outcome of chance; the nearer
    # whole number keeps the source closest to its target.
    last = rest.withColumn("copies", F.col("copies") + (F.col("fraction") >= 0.5).cast("int"))
    return done.union(last).select("row_key", "size", "source_size", "target", "copies")
