"""Files, catalog tables, the export load and JDBC."""

import uuid

import pytest
from pyspark.errors import PySparkException
from affinity.sources.tables import save_table

# Export lines made up for the test: quoted, padded, short, long, bad month,
# non-digit id, byte-order mark in the middle of the file, carriage return.
LINES = [
    "1,100,2025-01-02 03:04:05",
    '"2","200","2025-01-02 03:04:05.123"',
    " 3 , 300 ,2025-01-02 03:04:05.123456",
    "4,400",
    "5,500,2025-01-02 03:04:05,extra",
    "6,600,2025-13-01 00:00:00",
    "u7,700,2025-01-02 03:04:05",
    "﻿8,800,2025-01-02 03:04:05",
    "9,900,2025-01-02 03:04:05\r",
    ",1000,",
    "",
]


def test_save_table_refuses_existing(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert save_table(df, name).count() == 1
    with pytest.raises(PySparkException):
        save_table(df, name)
    assert spark.table(name).count() == 1
    assert save_table(df, name, mode="append").count() == 2
