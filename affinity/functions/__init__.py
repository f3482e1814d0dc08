"""Column functions: text tests, integer parsing and the conversion rate."""

from .rates import rate, rate_thousandths, rounded_rate
from .sql import register_functions
from .text import (
    WHITESPACE_CLASS,
    category_or_zero,
    is_blank,
    is_blank_or_null,
    parse_int_or_null,
    parse_int_strict,
    strip_space,
)

__all__ = [
    "WHITESPACE_CLASS",
    "category_or_zero",
    "is_blank",
    "is_blank_or_null",
    "parse_int_or_null",
    "parse_int_strict",
    "rate",
    "rate_thousandths",
    "register_functions",
    "rounded_rate",
    "strip_space",
]
