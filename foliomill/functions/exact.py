"""Decimal-accurate summation at floating-point speed.

Adding 0.1 twenty times as doubles gives slightly more than 2, which would put an asset in the wrong size class,
and the rounding error depends on the partitioning. Decimal columns avoid that but cost more than the rest of a
refine run combined. Instead, an exact number is a struct of ``whole`` and ``millionths``, which are integer-valued
and sum without error, and ``rest``, the residual beyond six decimal places, which is nearly always zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, rint, struct, when

_PARTS = ("whole", "millionths", "rest")
_MILLION = 1_000_000
# Rounding error that can remain when residuals cancel out.
_TOLERANCE = 1e-19


def as_exact(number: Column) -> Column:
    """Split a double into an exact-number struct. NaN and infinities are stored in ``whole``."""
    whole = rint(number)
    millionths = nanvl(rint((number - whole) * _MILLION), lit(0.0))
    rounded = (whole * _MILLION + millionths) / _MILLION
    decimal_residual = number.cast("decimal(37,20)") - rounded.cast("decimal(23,6)")
    residual = when((number == whole) | (number == rounded), 0.0).when(
        rounded == 0, number
    )
    return _build_exact_struct(
        whole, millionths, residual.otherwise(decimal_residual.cast("double"))
    )


def sum_exact(exact: Column) -> Column:
    """Aggregate exact numbers or partial sums into a total. Its fields are null if all inputs are null."""
    return _build_exact_struct(*[F.sum(exact[part]) for part in _PARTS])


def as_double(exact: Column) -> Column:
    """Convert an exact number to the nearest double."""
    whole = exact["whole"]
    # A single division gives the nearest double, but scaling a large number by a million would lose precision.
    rounded = when(F.abs(whole) < 1e9, _to_millionths(exact) / _MILLION)
    return rounded.otherwise(whole + exact["millionths"] / _MILLION) + exact["rest"]


def stable_sum(number: Column) -> Column:
    """Aggregate doubles into a sum that is independent of row order."""
    return as_double(sum_exact(as_exact(number)))


def exceeds(exact: Column, limit: int | Decimal) -> Column:
    """Check whether an exact number is greater than ``limit``, which must have at most six decimal places."""
    return _subtract_limit(exact, limit) > _TOLERANCE


def falls_below(exact: Column, limit: int | Decimal) -> Column:
    """Check whether an exact number is less than ``limit``, which must have at most six decimal places."""
    return _subtract_limit(exact, limit) < -_TOLERANCE


def _build_exact_struct(*parts: Column) -> Column:
    return struct(*[part.alias(name) for part, name in zip(parts, _PARTS, strict=True)])


def _to_millionths(exact: Column) -> Column:
    return exact["whole"] * _MILLION + exact["millionths"]


def _subtract_limit(exact: Column, limit: int | Decimal) -> Column:
    return (_to_millionths(exact) - int(limit * _MILLION)) / _MILLION + exact["rest"]
