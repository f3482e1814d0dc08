"""Scalar column functions: rounding, category parsing, blanks, SQL forms."""

from decimal import ROUND_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from affinity.functions import (
    category_or_zero,
    is_blank,
    parse_int_or_null,
    parse_int_strict,
    rate,
    register_functions,
)

RATE_CASES = [
    # (n, total, binary, exact)
    (None, 10, 0.0, 0.0),
    (1, 3, 0.334, 0.334),
    (1, 8, 0.125, 0.125),
    (1, 10, 0.101, 0.1),
    (3, 10, 0.3, 0.3),
    (7, 100, 0.071, 0.07),
    (1, 1000, 0.002, 0.001),
    (1, 5000, 0.001, 0.001),
]


def test_rate_cases(spark):
    df = spark.createDataFrame([(n, t) for n, t, _, _ in RATE_CASES], "n long, total long")
    rows = df.select(rate("n", "total", "binary").alias("b"), rate("n", "total", "exact").alias("e")).collect()
    assert [(r.b, r.e) for r in rows] == [(b, e) for _, _, b, e in RATE_CASES]


def test_rate_up_sql_matches_column_form(spark):
    register_functions(spark)
    pairs = [(n, d) for d in (1, 3, 7, 10, 97, 1000, 5000, 65536) for n in range(0, 40)]
    df = spark.createDataFrame(pairs, "n long, total long")
    rows = df.select(rate("n", "total").alias("col"), F.expr("rate_up(n, total)").alias("sql")).collect()
    assert all(r.col == r.sql for r in rows)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**7)), min_size=1, max_size=30))
def test_binary_rate_is_decimal_round_up_of_the_double(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, total long")
    got = [r.r for r in df.select(rate("n", "total").alias("r")).collect()]
    want = [float(Decimal(n / d).quantize(Decimal("0.001"), rounding=ROUND_UP)) for n, d in pairs]
    assert got == want


def test_category_or_zero_accepts(spark):
    texts = [None, "", " ", "\t", "\n", "　", " \n", "7", "+7", "007", " 7", "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.c for r in df.select(category_or_zero("s").alias("c")).collect()]
    assert got == [0, 0, 0, 0, 0, 0, 0, 7, 7, 7, 7, -3]


@pytest.mark.parametrize("junk", ["7.0", "abc", "2147483648", "１２", "1 2"])
def test_category_or_zero_fails_on_junk(spark, junk):
    df = spark.createDataFrame([(junk,)], "s string")
    with pytest.raises(PySparkException):
        df.select(category_or_zero("s")).collect()


def test_category_or_zero_sql_function(spark):
    register_functions(spark)
    df = spark.createDataFrame([(t,) for t in [None, " ", "　", "007", "+7"]], "s string")
    assert [r.c for r in df.selectExpr("int_or_zero(s) AS c").collect()] == [0, 0, 0, 7, 7]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("x1",)], "s string").selectExpr("int_or_zero(s)").collect()


def test_blank_follows_java_whitespace(spark):
    # U+00A0 and U+202F are no-break spaces, so not blank; U+3000 and U+2028 are.
    texts = ["", " ", "\t\r\n\x0b\x0c", "\x1c\x1f", "　", " ", " ", " ", "a", " a "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.b for r in df.select(is_blank("s").alias("b")).collect()]
    assert got == [True, True, True, True, True, True, False, False, False, False]


def test_lenient_and_strict_integer_parsing(spark):
    df = spark.createDataFrame([(t,) for t in ["  12 ", "0007", "x", "", None, "99999999999"]], "s string")
    lenient = [r.v for r in df.select(parse_int_or_null("s", "int").alias("v")).collect()]
    assert lenient == [12, 7, None, None, None, None]
    ok = spark.createDataFrame([("　12\t",), (None,)], "s string")
    assert [r.v for r in ok.select(parse_int_strict("s").alias("v")).collect()] == [12, None]
    with pytest.raises(PySparkException):
        df.select(parse_int_strict("s")).collect()
