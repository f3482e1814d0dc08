"""The corpus pipeline: from raw documents to balanced shards of a training mix.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns of ``documents``; the last adds shard and slot. ``run``
applies them in order and writes every stage's result to the shared folder,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import decontaminate, mixing, quality, sharding, simhash
from affinity.llm.jobs import GOOD_SCORE
from affinity.llm.rows import with_row_key
from affinity.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A NULL text counts as empty and is judged like any other. Equal texts get
    equal scores, so repeated rows stay or go together.
    """
    votes = quality.fit_votes(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score("text", votes, spark) >= GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of several rows with that id one stays, and of a group without ids one.
    NULL, empty and blank texts form one group.
    """
    keyed = with_row_key(docs)
    found = simhash.near_duplicates(keyed.select("row", "doc.text"), key="row", words=4, budget=4)
    ids = found.select("row", "component_id").join(keyed.select(F.col("row").alias("own"), "doc.doc_id"), F.col("row") == F.col("own"))
    first = ids.groupBy("component_id").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    return keyed.join(first.select("row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    NULL and empty texts hold none and stay, as does everything if the benchmark is empty.
    """
    keyed = with_row_key(docs)
    leaks = decontaminate.find_leaks(keyed.select(F.col("row").alias("doc_id"), "doc.text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: up to three times, or not at all.

    Documents without a source form a source of their own; those without
    words add nothing to the mix and are not taken.
    """
    keyed = with_row_key(docs)
    draw = F.xxhash64("doc.doc_id", "doc.text")
    sized = keyed.select(F.col("row").alias("row_key"), draw.alias("draw"), "doc.source", mixing.word_count("doc.text").alias("size"))
    taken = mixing.copies(materialize(sized, "sizes")).where("copies > 0").select(F.col("row_key").alias("row"), "copies")
    return keyed.join(taken, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to eight shards of near equal bytes; equal texts share a shard.

    NULL counts as empty text. The columns shard and slot are added, or
    replaced if they exist; all others stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.xxhash64(text).alias("item"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sharding.assign_shards(sized, shards=8).select(*kept, "shard", "slot")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
