"""Numeric parsing of published text, and percentage arithmetic.

Non-numeric text parses to null, whether or not the session runs in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept formats the publishers never use ('1d', '0x1p3', 'NaN'), so the text is
# validated with a regex first. ``\s`` matches ASCII whitespace only.
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
_FRACTIONAL_PATTERN = r"\A\s*+([+-]?+)(?=\.?\d)(\d*+)\.\d*+\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: '12.7' gives 12 and '1e3' gives null."""
    truncated = F.regexp_replace(text, _FRACTIONAL_PATTERN, r"$1\0$2")
    digits = F.when(text.rlike(_INTEGER_PATTERN), text).when(
        text.rlike(_FRACTIONAL_PATTERN), truncated
    )
    return digits.try_cast("int")


def to_year(text: Column) -> Column:
    """Parse a year like ``to_int``, with a fast path that skips the regex for four plain digits."""
    year = text.try_cast("int")
    return F.coalesce(
        F.when((F.octet_length(text) == 4) & (year >= 1000), year), to_int(text)
    )


def to_double(text: Column) -> Column:
    """Parse a finite double in decimal-point notation with an optional exponent."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def percent_factor(rate: Column) -> Column:
    """Return the multiplier for a change of ``rate`` percent."""
    return 1 + rate / 100


def apply_percent(value: Column, rate: Column) -> Column:
    """Increase ``value`` by ``rate`` percent."""
    return value * percent_factor(rate)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient. Unlike ``floor(a / b)``, this is exact for all 64-bit values."""
    return F.call_function("div", dividend, divisor)
