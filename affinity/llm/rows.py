"""A stable key for each row of a table, whatever its columns hold."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.session import materialize


def with_row_key(rows: DataFrame) -> DataFrame:
    """(doc: a struct of all columns of ``rows``, row: a key that tells apart even equal rows).

    The key is the row's file and place in it, so it costs nothing to make and
    is the same each time the table is read. Rows that do not come straight
    from files are written first. Within ``doc`` no column can clash with others.
    """
    doc = F.struct("*").alias("doc")
    key = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias("row")
    if "_metadata" not in map(str.lower, rows.columns):
        try:
            return rows.select(doc, key)
        except AnalysisException:  # not straight from files
            pass
    return materialize(rows.select(doc), "rows").select("doc", key)
