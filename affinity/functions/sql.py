"""Session SQL functions: the rate and category functions callable by name.

``rate_up(n, total)`` is the default rounded rate and ``int_or_zero(text)``
turns a category text into an integer. Both are SQL functions defined by an
expression, so Spark inlines them into the plan like any built-in and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .rates import RATE_UP_SQL
from .text import DECIMAL_INTEGER, WHITESPACE_CLASS

_STRIPPED = (
    "regexp_replace(s, r'\\A" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+\\z', '')"
)

INT_OR_ZERO_SQL = (
    "CASE WHEN s IS NULL OR s RLIKE r'\\A" + WHITESPACE_CLASS + "*\\z' THEN 0"
    f" WHEN {_STRIPPED} RLIKE r'{DECIMAL_INTEGER}' AND try_cast({_STRIPPED} AS INT) IS NOT NULL"
    f" THEN try_cast({_STRIPPED} AS INT)"
    " ELSE CAST(raise_error(concat('category is not a int: ''', s, '''')) AS INT) END"
)


def register_functions(spark: SparkSession) -> list[str]:
    """Define ``rate_up`` and ``int_or_zero`` as temporary functions of the session.

    Rerunning replaces them. Returns the function names.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION rate_up(n BIGINT, total BIGINT) "
        f"RETURNS DOUBLE RETURN {RATE_UP_SQL}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION int_or_zero(s STRING) "
        f"RETURNS INT RETURN {INT_OR_ZERO_SQL}"
    )
    return ["rate_up", "int_or_zero"]
