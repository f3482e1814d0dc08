"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """Whole rows (key, text, label) of at most ``most`` labelled documents.

    The labels with the smallest hashed keys are taken, so reruns agree. Rows
    without a key or label, and labels without a document, are left out. The
    chosen labels are at most ``most`` short rows, small enough to broadcast.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_key"), "_key", "label")
        .limit(most)
    )
    texts = docs.select(F.col(key).alias("_doc"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_key")).select("_key", "text", "label")
