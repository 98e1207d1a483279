"""Data quality checks for landed portfolio files: inventory, weight totals, gaps and version diffs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    lag,
    lead,
    posexplode,
    when,
)

from foliomill.analytics.portfolios import PORTFOLIO_KEYS, VERSION_KEYS, apply_per_index
from foliomill.functions.exact import (
    as_double,
    as_exact,
    exceeds,
    falls_below,
    sum_exact,
)
from foliomill.operators.groups import join_lookup, broadcast_if_small
from foliomill.operators.ordered import build_calendar
from foliomill.operators.skew import GroupOperations
from foliomill.quality.parsing import with_parsed_numbers
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN, FETCHED_AT_COLUMN


def compute_daily_inventory(raw_df: DataFrame) -> DataFrame:
    """Return row, file, version, index and code counts and the arrival time range for each date partition.

    Files and codes are aggregated separately, from different columns. Computing all distinct counts in one
    aggregation would make Spark replicate every raw row once per count.
    """
    versions_df = raw_df.groupBy(
        PARTITION_DATE_COLUMN, "source_key", FETCHED_AT_COLUMN, "index_code"
    ).agg(
        count("*").alias("rows"),
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
    )
    file_stats_df = versions_df.groupBy(PARTITION_DATE_COLUMN).agg(
        F.sum("rows").alias("row_count"),
        count_distinct("source_key").alias("file_count"),
        count_distinct("source_key", FETCHED_AT_COLUMN).alias("version_count"),
        count_distinct("index_code").alias("index_count"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )
    code_counts_df = raw_df.groupBy(PARTITION_DATE_COLUMN).agg(
        count_distinct("cod").alias("code_count")
    )
    count_columns = [
        "row_count",
        "file_count",
        "version_count",
        "index_count",
        "code_count",
    ]
    return file_stats_df.join(code_counts_df, PARTITION_DATE_COLUMN).select(
        PARTITION_DATE_COLUMN, *count_columns, "first_arrival", "last_arrival"
    )


def weight_totals(raw_df: DataFrame, tolerance: Decimal = Decimal("0.1")) -> DataFrame:
    """Check that each file version's weights sum to 100 within ``tolerance``, and count its duplicate codes."""
    total = col("total")

    def aggregate_versions(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        code_totals_df = (
            with_parsed_numbers(df)
            .groupBy(*VERSION_KEYS, "cod")
            .agg(
                count("*").alias("rows"),
                sum_exact(as_exact(col("weight"))).alias("total"),
            )
        )
        version_totals_df = code_totals_df.groupBy(*VERSION_KEYS).agg(
            F.sum("rows").alias("row_count"),
            count_if(isnotnull("cod") & (col("rows") > 1)).alias("repeated_codes"),
            sum_exact(total).alias("total"),
        )
        return group_ops.with_aggregates(
            version_totals_df, PORTFOLIO_KEYS, {"last_fetch": F.max(FETCHED_AT_COLUMN)}
        )

    verdict = (
        when(as_double(total).isNull(), "unreadable")
        .when(falls_below(total, 100 - tolerance), "under")
        .when(exceeds(total, 100 + tolerance), "over")
        .otherwise("ok")
    )
    return apply_per_index(raw_df, aggregate_versions).select(
        *VERSION_KEYS,
        "row_count",
        "repeated_codes",
        as_double(total).alias("weight_total"),
        verdict.alias("verdict"),
        (col(FETCHED_AT_COLUMN) == col("last_fetch")).alias("is_latest"),
    )


def find_landing_gaps(raw_df: DataFrame) -> DataFrame:
    """Find ranges of trading days with no file for each index. A trading day is one on which any index has a file."""
    landed_dates_df = raw_df.select(*PORTFOLIO_KEYS).distinct()
    date_window = Window.partitionBy("index_code").orderBy(PARTITION_DATE_COLUMN)
    gaps_df = landed_dates_df.join(
        build_calendar(raw_df, PARTITION_DATE_COLUMN), PARTITION_DATE_COLUMN
    ).select(
        "index_code",
        lag("next").over(date_window).alias("gap_start"),
        col("previous").alias("gap_end"),
        (col("position") - lag("position").over(date_window) - 1).alias("missing_days"),
    )
    return gaps_df.filter(col("missing_days") > 0)


def diff_versions(raw_df: DataFrame) -> DataFrame:
    """Return the codes added, removed or reweighted between consecutive fetches of the same index and day.

    Each row is emitted as *after* for its own version and *before* for the next, so a single aggregation can
    compare the two. Most days are fetched only once and are filtered out before any strings are parsed.
    """
    version_window = Window.partitionBy(*PORTFOLIO_KEYS).orderBy(FETCHED_AT_COLUMN)
    has_previous = lag(FETCHED_AT_COLUMN).over(version_window).isNotNull()
    versions_df = raw_df.select(*VERSION_KEYS).distinct()
    comparisons_df = versions_df.withColumns(
        {
            "before_for": lead(FETCHED_AT_COLUMN).over(version_window),
            "after_for": when(has_previous, col(FETCHED_AT_COLUMN)),
        }
    ).dropna(how="all", subset=["before_for", "after_for"])

    parsed_df = with_parsed_numbers(
        join_lookup(
            raw_df.dropna(subset=["cod"]),
            broadcast_if_small(comparisons_df),
            VERSION_KEYS,
        )
    )
    sides = posexplode(array("before_for", "after_for")).alias(
        "side", FETCHED_AT_COLUMN
    )
    is_before = col("side") == 0
    is_after = col("side") == 1
    diff_df = (
        parsed_df.select(*PORTFOLIO_KEYS, "cod", "weight", sides)
        .dropna(subset=[FETCHED_AT_COLUMN])
        .groupBy(*VERSION_KEYS, "cod")
        .agg(
            when(bool_and(is_after), "added")
            .when(bool_and(is_before), "removed")
            .alias("change_kind"),
            F.max(when(is_before, col("weight"))).alias("weight_before"),
            F.max(when(is_after, col("weight"))).alias("weight_after"),
        )
    )
    has_changed = isnotnull("change_kind") | ~equal_null(
        "weight_before", "weight_after"
    )
    return diff_df.filter(has_changed).fillna("reweighted", ["change_kind"])
