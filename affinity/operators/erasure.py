"""Erase all records of customers who asked to be forgotten.

Each shop table names its customers in its own way: as a number, as text, as the
first field of a CSV line or inside a document. ``ACCOUNT_OF`` reads the account
of each row; rows whose account is missing or unreadable belong to nobody and
are never erased.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..functions.text import DECIMAL_INTEGER, parse_int_or_null
from ..sources.documents import parse_documents
from ..sources.files import csv_values, without_line_marks

_EXPORT_USER = StructType([StructField("_line_user", IntegerType())])


def _export_accounts(lines: DataFrame) -> DataFrame:
    marked = lines.withColumn("_line", without_line_marks("value"))
    return csv_values(marked, "_line", _EXPORT_USER).withColumnRenamed("_line_user", "_account").drop("_line")


def _document_account(body: str) -> Column:
    """The top-level ``userId``: a number, a wrapped number or a string of digits."""
    text = parse_documents(body, "userId string")["userId"]
    return F.coalesce(parse_documents(body, "userId long")["userId"], F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint")))


#: How to add the column ``_account`` to each table.
ACCOUNT_OF: dict[str, Callable[[DataFrame], DataFrame]] = {
    "favorites": lambda t: t.withColumn("_account", F.col("user_id")),
    "purchases": lambda t: t.withColumn("_account", parse_int_or_null("user_id")),
    "favorite_export": _export_accounts,
    "store_docs": lambda t: t.withColumn("_account", _document_account("body")),
}


def with_account(name: str, table: DataFrame) -> DataFrame:
    """``table`` with the account each row belongs to, as BIGINT column ``_account``."""
    return ACCOUNT_OF[name](table).withColumn("_account", F.col("_account").cast("bigint"))


def erase_accounts(tables: dict[str, DataFrame], accounts: DataFrame, folder: str) -> DataFrame:
    """Write each table to ``folder`` without the rows of ``accounts`` (column ``user_id``), and report what went.

    The inputs stay as they are: replace them once all tables are written. A
    file that exists already fails the run. Returns the rows erased per
    listed account and table, for tables that had any. Remaining rows keep every
    column and value, repeated rows included.
    """
    listed = accounts.select(F.col("user_id").cast("bigint").alias("_listed")).where("_listed IS NOT NULL").distinct()
    reports = []
    for name, table in tables.items():
        owned = with_account(name, table)
        owner = F.col("_account") == F.col("_listed")
        owned.join(listed, owner, "left_anti").select(*table.columns).write.mode("error").parquet(f"{folder}/{name}.parquet")
        gone = owned.select("_account").groupBy("_account").agg(F.count("*").alias("erased")).join(listed, owner, "left_semi")
        reports.append(gone.select(F.col("_account").alias("user_id"), F.lit(name.lower()).alias("table_name"), "erased"))
    return reduce(DataFrame.unionByName, reports)
