"""Row-level validation rules for rejecting landed rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, isnull, least, struct, when

from foliomill.functions.columns import is_blank, named, unpack_struct
from foliomill.functions.numbers import (
    finite_or_null,
    quantity_from_text,
    weight_from_text,
)


@dataclass(frozen=True)
class QualityChecks:
    """Named failure conditions (``faults``) in reporting order, and the derived columns they share (``readings``)."""

    readings: Mapping[str, Column]
    faults: Mapping[str, Column]

    def with_reasons(self, df: DataFrame) -> DataFrame:
        """Add a ``reasons`` column with the comma-separated names of failed checks; empty for valid rows."""
        reasons = concat_ws(
            ",", *[when(condition, name) for name, condition in self.faults.items()]
        )
        parsed_df = df.withColumns(dict(self.readings))
        return parsed_df.select(
            *map(named, df.columns), unpack_struct(struct(reasons.alias("reasons")))
        )


def portfolio_checks() -> QualityChecks:
    """Build checks for invalid portfolio values that the refine job would silently default, skip or accept."""
    derived_columns = {
        "_weight": weight_from_text(col("part")),
        "_quantity": quantity_from_text(col("theoricalqty")),
    }
    weight, quantity = map(col, derived_columns)
    failure_conditions = {
        "missing_code": is_blank(col("cod")),
        "missing_weight": col("part").isNull(),
        "unreadable_weight": weight.isNull(),
        "weight_out_of_range": ~weight.between(0, 100),
        "missing_quantity": col("theoricalqty").isNull(),
        "unreadable_quantity": quantity.isNull(),
        "negative_quantity": quantity < 0,
    }
    return QualityChecks(derived_columns, failure_conditions)


def quote_checks() -> QualityChecks:
    """Build completeness and consistency checks for price bars. NaN and infinities count as missing."""
    derived_columns = {
        f"_{name}": finite_or_null(col(name))
        for name in ("prcabert", "prcfchmt", "prcmax", "prcmin", "voltot")
    }
    opening, closing, high, low, volume = map(col, derived_columns)
    failure_conditions = {
        "missing_code": is_blank(col("cod")),
        "missing_value": reduce(or_, map(isnull, derived_columns)),
        "nonpositive_price": least(opening, closing, high, low) <= 0,
        "negative_volume": volume < 0,
        "high_below_low": high < low,
        "outside_range": (greatest(opening, closing) > high)
        | (least(opening, closing) < low),
    }
    return QualityChecks(derived_columns, failure_conditions)
