"""Reconciliation of a daily refined table against the raw zone it was built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nvl, when

from foliomill.functions.columns import named
from foliomill.functions.numbers import finite_or_null
from foliomill.operators.refine import PARTITION_DATE, asset_keys, refine_days
from foliomill.operators.summary import QUANTITY, ROW_COUNT, WEIGHT

OK, ORPHAN = "ok", "orphan"
ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-9

_TOTAL_COLUMNS = {"rows": ROW_COUNT, "weight": WEIGHT.total, "quantity": QUANTITY.total}
_DISCREPANCY_TYPES = ("missing", "extra", "doubled", "stale")


def audit_days(raw_df: DataFrame, refined_df: DataFrame) -> DataFrame:
    """Return each day's raw row count, the row count its refined rows cover, discrepancy counts and a verdict.

    Each asset's row count, weight and quantity are summed over all runs of the day. An asset is ``missing`` if it is
    only in the raw data, ``extra`` if it is only in the refined table, ``doubled`` if its covered row count exceeds
    the raw count, and ``stale`` on any other mismatch. A day is ``missing`` if it has no refined rows and ``orphan``
    if it has no raw rows; otherwise it is ``doubled``, ``stale`` or ``ok`` depending on its assets. Any day that is
    not ``ok`` needs a backfill.
    """
    expected_df = refine_days(raw_df)
    keys = [PARTITION_DATE, *map(named, asset_keys(expected_df))]

    def select_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *keys,
            *[
                nvl(column, lit(0)).alias(f"{prefix}_{measure}")
                for measure, column in _TOTAL_COLUMNS.items()
            ],
        )

    covered_df = select_totals(
        refined_df if refined_df.columns else expected_df.limit(0), "covered"
    )
    combined_df = select_totals(expected_df, "raw").unionByName(
        covered_df, allowMissingColumns=True
    )
    asset_totals_df = combined_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in combined_df.columns[len(keys) :]]
    )
    raw_rows = col("raw_rows")
    covered_rows = col("covered_rows")
    discrepancy = (
        when(covered_rows.isNull(), "missing")
        .when(raw_rows.isNull(), "extra")
        .when(covered_rows > raw_rows, "doubled")
        .when(
            (covered_rows < raw_rows)
            | _totals_differ("weight")
            | _totals_differ("quantity"),
            "stale",
        )
    )
    verdict = (
        when(count(covered_rows) == 0, "missing")
        .when(count(raw_rows) == 0, ORPHAN)
        .when(count_if(discrepancy == "doubled") > 0, "doubled")
        .when(count(discrepancy) > 0, "stale")
        .otherwise(OK)
    )
    return asset_totals_df.groupBy(PARTITION_DATE).agg(
        *[
            nvl(F.sum(name), lit(0)).alias(name)
            for name in ("raw_rows", "covered_rows")
        ],
        *[
            count_if(discrepancy == kind).alias(f"groups_{kind}")
            for kind in _DISCREPANCY_TYPES
        ],
        verdict.alias("verdict"),
    )


def _totals_differ(measure: str) -> Column:
    """Check whether the totals differ beyond the rounding tolerance. Non-finite values are compared exactly."""
    expected = col(f"raw_{measure}")
    actual = col(f"covered_{measure}")
    exceeds_tolerance = F.abs(
        finite_or_null(expected) - finite_or_null(actual)
    ) > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    return nvl(exceeds_tolerance, expected != actual)
