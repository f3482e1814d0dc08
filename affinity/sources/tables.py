"""Catalog tables: register, scan, save and count.

The jobs read their inputs as named tables of the session catalog, the way a
warehouse job reads its event tables. ``register_parquet_tables`` makes a
folder of Parquet files available under those names.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables of the shop: catalog, event logs and the file and document drops.
SHOP_TABLES = ("plans", "favorites", "purchases", "favorite_export", "file_lines", "store_docs")


def register_parquet_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = SHOP_TABLES
) -> list[str]:
    """Expose ``{folder}/{name}.parquet`` as session views named ``name``.

    A view is only a name for a scan: no data is read here, and column
    pruning and filter pushdown still reach the files. Rerunning replaces the
    views. Returns the names registered.
    """
    registered = []
    for name in names:
        spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").createOrReplaceTempView(name)
        registered.append(name)
    return registered


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All rows of a catalog table, with all columns or just ``columns`` in that order."""
    df = spark.table(name)
    return df if columns is None else df.select(*columns)


def save_table(df: DataFrame, name: str, mode: str = "error", partition_by: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as a managed catalog table and return the table as stored.

    ``mode`` is ``error`` (default: an existing table makes the call fail and
    stays unchanged), ``append``, ``overwrite`` or ``ignore``.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def row_counts(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """One row per table: ``table_name`` (lower case) and its number of ``rows``.

    Each count is a metadata-light aggregate over its table; the counts are
    stacked with a union, so all tables are counted in one job.
    """
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.lower()).alias("table_name"), "rows"
        )
        for name in names
    ]
    if not parts:
        raise ValueError("no table names given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
