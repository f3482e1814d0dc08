"""Keyword search over the lines of a text file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_KEYWORDS = ("spark", "hadoop")


def matching_lines(lines: DataFrame, keyword: str = "spark", column: str = "value") -> DataFrame:
    """Lines containing ``keyword`` as a literal, case-sensitive substring."""
    return lines.where(F.col(column).contains(keyword))


def keyword_counts(
    lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, column: str = "value"
) -> DataFrame:
    """Per keyword, the number of lines that contain it: ``keyword, lines``.

    All keywords are counted in one pass over the lines, each as a
    conditional count, and the single result row is turned into one row per
    keyword. A line counts once per keyword and may count for several;
    keywords with no match get 0.
    """
    if not keywords:
        raise ValueError("no keywords given")
    counts = lines.agg(
        *[F.count_if(F.col(column).contains(k)).alias(f"k{i}") for i, k in enumerate(keywords)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("lines")) for i, k in enumerate(keywords)])
    )
    return counts.select(stacked.alias("kw")).select("kw.keyword", F.col("kw.lines").cast("long").alias("lines"))
