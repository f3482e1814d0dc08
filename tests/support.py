"""Helpers shared by the tests: data folders and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

SHOP_TABLES = ("plans", "favorites", "purchases", "favorite_export", "file_lines", "store_docs")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str, tables=SHOP_TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return names, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 9, check_names: bool = True) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows.

    Floats are compared after rounding to ``digits`` decimals. Returns the
    number of rows.
    """
    names, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    if check_names:
        assert list(spark_df.columns) == names, (spark_df.columns, names)
    e, g = normalized(expected, digits), normalized(got, digits)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return len(got)
