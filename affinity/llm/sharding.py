"""Shards of near equal size, with equal texts kept together.

Sizes are balanced by the differencing method of Karmarkar and Karp. A partial
partition splits some groups over all shards; its spread is the largest shard
less the smallest. The two partial partitions with the largest spreads are
combined in opposite order, large on small, until one is left.

On a cluster, groups are first packed into lumps: every task differences a
bounded number of groups into ``LUMPS`` near equal parts. Lumps are groups of
the next level, until few enough are left for the shards themselves. Groups
too large to be packed keep to themselves up to the last level.
"""

from __future__ import annotations

import heapq
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import materialize

LUMPS = 64


def difference(sizes: list[int], parts: int) -> list[int]:
    """The part (0 to ``parts`` - 1) of each item, by repeated differencing; parts are near equal in size."""
    if not sizes:
        return []
    order = count()
    # A partial partition: its parts' (size above the smallest, tree of items), largest first; empty parts are left out.
    heap = [(-s, next(order), [(s, i)]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(a) + len(b) <= parts:
            both = a + b
        else:
            both = a + [(0, None)] * (parts - len(a))
            for k, (size, items) in enumerate(b, 1):
                have = both[-k]
                both[-k] = (have[0] + size, items if have[1] is None else (have[1], items))
        both.sort(key=lambda x: -x[0])
        least = both[-1][0] if len(both) == parts else 0
        if least:
            both = [(s - least, items) for s, items in both]
        heapq.heappush(heap, (-both[0][0], next(order), both))
    labels = [0] * len(sizes)
    for part, (_, items) in enumerate(heap[0][2]):
        todo = [items]
        while todo:
            x = todo.pop()
            if isinstance(x, tuple):
                todo += x
            elif x is not None:
                labels[x] = part
    return labels


def shard_groups(groups: DataFrame, shards: int, most: int = 20_000) -> DataFrame:
    """(item, shard) for rows (item long, size long); items are distinct.

    No task differences more than about ``most`` items.
    """
    level = groups.select(F.col("item").alias("item"), "size")
    steps = []
    while (n := level.count()) > most:
        buckets = -(-n * 2 // most)
        large = level.agg(F.sum("size")).first()[0] / (shards * LUMPS)

        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["size", "item"], ascending=[False, True], ignore_index=True)
            return rows.assign(lump=rows["bucket"] * LUMPS + difference(rows["size"].tolist(), LUMPS))

        small = level.where(F.col("size") <= large).withColumn("bucket", F.pmod(F.xxhash64("item"), F.lit(buckets)))
        packed = materialize(small.groupBy("bucket").applyInPandas(pack, "item long, size long, bucket long, lump long"), "lumps")
        # Items with a level of their own are told apart from lumps by their sign.
        single = level.where(F.col("size") > large)
        alone = materialize(single.select("item", "size", (-1 - F.row_number().over(Window.orderBy("item"))).cast("long").alias("lump")), "lumps")
        steps.append(packed.select("item", "lump").union(alone.select("item", "lump")))
        level = packed.groupBy("lump").agg(F.sum("size").alias("size")).union(alone.select("lump", "size")).withColumnRenamed("lump", "item")

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "item"], ascending=[False, True], ignore_index=True)
        return pd.DataFrame({"item": rows["item"], "shard": difference(rows["size"].tolist(), shards)})

    found = materialize(level.groupBy().applyInPandas(deal, "item long, shard int"), "shards")
    for step in reversed(steps):
        found = step.join(found.withColumnRenamed("item", "_item"), F.col("lump") == F.col("_item")).select("item", "shard")
    return found


def assign_shards(rows: DataFrame, shards: int = 8, order: str = "doc_id", rows_per_part: int = 50_000) -> DataFrame:
    """``rows`` with shard and slot; ``item`` (long) names what must stay together, ``size`` is balanced.

    Slots number a shard's rows from 0 without gaps. Existing columns named
    shard or slot are replaced. A table without rows gives none.
    """
    rows = rows.drop("shard", "slot")
    groups = materialize(rows.groupBy("item").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "groups")
    placed = shard_groups(groups, shards).withColumnRenamed("item", "_item")
    parts = max(1, -(-(groups.agg(F.sum("n")).first()[0] or 0) // (rows_per_part * shards)))
    part = F.pmod(F.xxhash64(order, "item"), F.lit(parts)).alias("_part")
    rows = materialize(rows.join(placed, F.col("item") == F.col("_item")).drop("_item").select("*", part), "shards")
    # Slots: number the rows within small parts, and start each part where the one before ends.
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_part").count().select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(order, "item")) - 1
    slotted = rows.withColumn("_within", within).join(starts, ["shard", "_part"])
    return slotted.withColumn("slot", (F.col("_start") + F.col("_within")).cast("long")).drop("_part", "_start", "_within")
