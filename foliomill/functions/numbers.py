"""Parse numeric strings in the source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_replace,
    replace,
    when,
)

# Defaults for rows with a missing weight or quantity.
DEFAULT_WEIGHT = 1.0
DEFAULT_QUANTITY = 1000.0

# Characters stripped from a weight, such as a percent sign or currency symbol.
_NOT_PART_OF_WEIGHT = "[^0-9.-]"
_BARE_WEIGHT = r"\A[0-9,]*+\z"
_PLAIN_NUMBER = (
    r"\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))\s*\z"
)
_EXPONENT_OR_DECORATION = r"(\d[eE])\+?(-?\d)|[^0-9,-]"
_LONG_MANTISSA = r"\.\d{15,}E"
_INFINITY = float("inf")


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def weight_from_text(text: Column) -> Column:
    """Parse a weight with a decimal comma: ``12,5%`` becomes 12.5.

    Null input returns the default. Empty or unparseable strings return null.
    """
    normalized = _replace_literal(text, ",", ".")
    # Most weights have no characters to strip, and a regex match is far cheaper than a replacement.
    cleaned = when(text.rlike(_BARE_WEIGHT), normalized).otherwise(
        regexp_replace(normalized, _NOT_PART_OF_WEIGHT, "")
    )
    return when(text.isNull(), DEFAULT_WEIGHT).otherwise(cleaned.try_cast("double"))


def quantity_from_text(text: Column) -> Column:
    """Parse a quantity with dots as thousands separators and a decimal comma: ``1.234,5`` becomes 1234.5.

    Null input returns the default. Empty or unparseable strings return null.
    """
    normalized = _replace_literal(_replace_literal(text, ".", ""), ",", ".")
    return when(text.isNull(), DEFAULT_QUANTITY).otherwise(
        normalized.try_cast("double")
    )


def parse_units(text: Column) -> Column:
    """Parse units held, written with a decimal comma, ignoring non-numeric characters.

    ``1.234,5 un`` becomes 1234.5 and ``2,5E6`` becomes 2500000. No default is applied.
    """
    return _replace_literal(
        regexp_replace(text, _EXPONENT_OR_DECORATION, "$1$2"), ",", "."
    ).try_cast("double")


def parse_plain_number(text: Column) -> Column:
    """Parse a number in decimal-point notation, or an infinity; return null for anything else.

    Stricter than a cast, which also accepts ``5d``, ``NaN`` and hexadecimal.
    """
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < _INFINITY, number)


def is_finite_positive(number: Column) -> Column:
    """Check whether a number is finite and positive, in a form that supports Parquet predicate pushdown.

    Spark sorts NaN above infinity, so NaN is rejected too.
    """
    return (number > 0) & (number < _INFINITY)


def format_shortest_double(number: Column) -> Column:
    """Format a double with the fewest digits that round-trip, in scientific notation outside 0.001 to 1e7.

    Before Java 19 a cast can give more digits than needed (2e23 becomes ``1.9999999999999998E23``), so
    long mantissas are reformatted with 15, 16 or 17 significant digits.
    """
    text = number.cast("string")
    candidates = [
        format_string(f"%.{precision}e", number) for precision in (14, 15, 16)
    ]
    shortest = coalesce(
        *[
            when(candidate.try_cast("double") == number, candidate)
            for candidate in candidates
        ]
    )
    normalized = regexp_replace(shortest, r"(\.\d+?)0*e\+?(-?)0*(\d+)", "$1E$2$3")
    return coalesce(when(text.rlike(_LONG_MANTISSA), normalized), text)
