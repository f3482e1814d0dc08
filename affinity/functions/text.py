"""Text predicates and integer parsing for dirty id and category columns.

Ids and categories arrive as text from the policy system. They can be NULL,
empty, white space only, padded, or carry leading zeros. These helpers keep
the whole test inside Spark expressions, so they stay in generated code and
never go through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space: those for which Java's
# Character.isWhitespace is true. That is tab, line feed, vertical tab, form
# feed, carriage return, U+001C-U+001F, and the Unicode space, line and
# paragraph separators except the no-break spaces U+00A0, U+2007 and U+202F.
# The class is written in a syntax that both Java regular expressions and RE2
# accept, so the same text serves Spark and SQL engines such as DuckDB.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)

# An optional sign followed by ASCII decimal digits, nothing else.
DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"

_BLANK = r"\A" + WHITESPACE_CLASS + r"*\z"
_EDGE_SPACE = r"\A" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space; NULL stays NULL."""
    return _col(c).rlike(_BLANK)


def is_blank_or_null(c: Column | str) -> Column:
    """True when the text is NULL, empty or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK)


def strip_space(c: Column | str) -> Column:
    """Remove white space (as in ``WHITESPACE_CLASS``) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_int_or_null(c: Column | str, type_name: str = "int") -> Column:
    """Read text as a decimal integer, or NULL when it is not one.

    Surrounding white space is ignored, a sign and leading zeros are allowed,
    and only ASCII digits count. NULL, blank text, other text and values out
    of the range of ``type_name`` give NULL. Used where unreadable ids must
    simply match nothing, as in joins of purchases to favorites.
    """
    c = _col(c)
    t = strip_space(c)
    # Most ids are plain digits: test those first and strip only the rest.
    return F.when(c.rlike(DECIMAL_INTEGER), c.try_cast(type_name)).when(
        t.rlike(DECIMAL_INTEGER), t.try_cast(type_name)
    )


def parse_int_strict(c: Column | str, type_name: str = "int", what: str = "value") -> Column:
    """Read text as a decimal integer and fail the query on anything else.

    NULL stays NULL. Text that is not an optional sign and ASCII digits, or
    that does not fit ``type_name``, raises an error naming ``what``, so junk
    never turns silently into a missing or wrapped value.
    """
    c = _col(c)
    t = strip_space(c)
    v = t.try_cast(type_name)
    return (
        F.when(c.isNull(), F.lit(None).cast(type_name))
        .when(t.rlike(DECIMAL_INTEGER) & v.isNotNull(), v)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a {type_name}: '"), c, F.lit("'"))).cast(type_name)
        )
    )


def category_or_zero(c: Column | str) -> Column:
    """A purchase's category text as an integer; NULL or blank gives 0.

    Any other text must be an optional sign and ASCII digits within INT range
    ('7', '+7' and '007' give 7); anything else fails the query.
    """
    c = _col(c)
    return F.when(is_blank_or_null(c), F.lit(0)).otherwise(parse_int_strict(c, "int", "category"))


def to_int_checked(c: Column | str, what: str = "value") -> Column:
    """Cast a number to INT, failing the query when it does not fit.

    The check does not depend on the session's ANSI setting: an out-of-range
    id never wraps around.
    """
    c = _col(c)
    return F.when(c.isNull() | c.between(-(2**31), 2**31 - 1), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} out of INT range: "), c.cast("string"))).cast("int")
    )
