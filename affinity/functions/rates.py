"""The conversion-rate function: a count over a total, rounded up to thousandths.

Three rounding modes exist:

``binary``  (default) rounds up the exact binary value of the double quotient,
            as a decimal rounding of the double ``n / total`` would. The double
            for 0.1 lies slightly above one tenth, so 1/10 gives 0.101 while
            3/10 gives 0.3.
``exact``   rounds the true fraction up: ``ceil(n * 1000 / total)`` in integers.
``none``    keeps the double quotient unrounded. Once the total is far larger
            than each user's count, both rounded modes collapse every non-zero
            rate to 0.001; this mode keeps the signal.

The rounded modes work in integer thousandths, so sums over many users are
exact and do not depend on the order of addition.

The binary mode needs the rounding error of ``r * 1000``. Dekker's split (1971)
recovers it in plain doubles: ``r`` is cut into a 26-bit head and a tail, each
of which multiplies by 1000 without error. That keeps the function a native
Spark expression instead of a per-row decimal conversion in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_MODES = ("binary", "exact", "none")

# 2**27 + 1, the constant of Dekker's split for 53-bit doubles.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_thousandths(n: Column | str, total: Column | str, rounding: str = "binary") -> Column:
    """The rate ``n / total`` rounded up, as a whole number of thousandths.

    A NULL count gives 0. Only the ``binary`` and ``exact`` modes have
    thousandths; ``none`` raises.
    """
    n, total = _col(n), _col(total)
    if rounding == "exact":
        # Integer division: a double quotient would lose digits of large counts.
        value = F.call_function("div", n.cast("long") * 1000 + total.cast("long") - 1, total.cast("long"))
    elif rounding == "binary":
        r = n.cast("double") / total.cast("double")
        p = r * 1000.0
        big = r * _SPLITTER
        hi = big - (big - r)
        err = (hi * 1000.0 - p) + (r - hi) * 1000.0
        c = F.ceil(p)
        value = c + F.when((p == c) & (err > 0.0), F.lit(1)).otherwise(F.lit(0))
    else:
        raise ValueError(f"rounding {rounding!r} has no thousandths; use 'binary' or 'exact'")
    return F.when(n.isNull(), F.lit(0).cast("long")).otherwise(value.cast("long"))


def rate(n: Column | str, total: Column | str, rounding: str = "binary") -> Column:
    """The rate as a double: rounded thousandths / 1000, or the plain quotient."""
    if rounding not in ROUNDING_MODES:
        raise ValueError(f"unknown rounding {rounding!r}; expected one of {ROUNDING_MODES}")
    n, total = _col(n), _col(total)
    if rounding == "none":
        return F.when(n.isNull(), F.lit(0.0)).otherwise(n.cast("double") / total.cast("double"))
    return rate_thousandths(n, total, rounding) / 1000.0


def rounded_rate(n: Column | str, total: Column | str) -> Column:
    """The default rate function: binary rounding up to thousandths."""
    return rate(n, total, "binary")


# The same function as SQL text, for registration as a session function. It
# spells out the steps of ``rate_thousandths`` above; the tests check that both
# give the same values.
_R = "(CAST(n AS DOUBLE) / CAST(total AS DOUBLE))"
_P = f"({_R} * 1000.0D)"
_BIG = f"({_R} * 134217729.0D)"
_HI = f"({_BIG} - ({_BIG} - {_R}))"
_ERR = f"(({_HI} * 1000.0D - {_P}) + ({_R} - {_HI}) * 1000.0D)"
RATE_UP_SQL = (
    f"CASE WHEN n IS NULL THEN 0.0D ELSE (CAST(ceil({_P}) AS BIGINT)"
    f" + CASE WHEN {_P} = ceil({_P}) AND {_ERR} > 0.0D THEN 1 ELSE 0 END) / 1000.0D END"
)
