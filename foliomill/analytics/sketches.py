"""Approximate aggregations that shuffle small, mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from foliomill.functions.numbers import weight_from_text
from foliomill.functions.times import month_start
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
COVERAGE_KEYS = {
    "code": ["cod"],
    "index": ["index_code"],
    "membership": ["cod", "index_code"],
}
WHOLE_PERIOD = "ALL"

# 2^15 registers give a standard error of about 0.6%.
_LOG2_REGISTERS = 15
_MERGE_TASKS = 256


def estimate_weight_quantiles(raw: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate quantiles of the parseable weights by month and segment, each within ``rank_error`` of its true rank."""
    weights = raw.select(
        month_start(PARTITION_DATE_COLUMN),
        "segment",
        weight_from_text(col("part")).alias("weight"),
    )
    segment_stats = weights.groupBy("month_start", "segment").agg(
        count("weight").alias("value_count"),
        percentile_approx(
            "weight", list(QUANTILES.values()), math.ceil(1 / rank_error)
        ).alias("quantiles"),
    )
    quantiles = {
        name: col("quantiles")[position] for position, name in enumerate(QUANTILES)
    }
    return (
        segment_stats.filter(col("value_count") > 0)
        .withColumns(quantiles)
        .drop("quantiles")
    )


def build_daily_coverage_sketches(raw: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of codes, indices and memberships, excluding null codes."""
    # Hash the values first because the sketch ignores empty strings and accepts only one column.
    sketches = [
        hll_sketch_agg(xxhash64(*keys), _LOG2_REGISTERS).alias(f"{name}_sketch")
        for name, keys in COVERAGE_KEYS.items()
    ]
    bucketed = raw.filter(isnotnull("cod")).withColumn("merger", _merge_bucket())
    partial_sketches = bucketed.groupBy(PARTITION_DATE_COLUMN, "merger").agg(
        count("*").alias("rows"), *sketches
    )
    unions = [
        hll_union_agg(f"{name}_sketch").alias(f"{name}_sketch")
        for name in COVERAGE_KEYS
    ]
    return partial_sketches.groupBy(PARTITION_DATE_COLUMN).agg(
        F.sum("rows").alias("row_count"), *unions
    )


def estimate_coverage_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct code, index and membership counts per month and overall."""
    periods = explode(
        array(date_format(PARTITION_DATE_COLUMN, "yyyy-MM"), lit(WHOLE_PERIOD))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(f"{name}_estimate")
        for name in COVERAGE_KEYS
    ]
    with_period = daily_sketches.withColumn("period_label", periods)
    return with_period.groupBy("period_label").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def find_frequent_codes(raw: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every code with at least ``share`` of the rows, and none with less than ``share / 2``.

    Each task builds one frequent-items sketch, with a frequency error below ``share / 4``.
    """
    if not 0.00002 <= share <= 1:
        raise ValueError("share must lie between 0.00002 and 1")
    cutoff = 0.75 * share
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    codes = raw.filter(isnotnull("cod")).select("cod", _merge_bucket().alias("merger"))
    partial_sketches = codes.groupBy("merger").agg(
        call_function(
            "approx_top_k_accumulate", col("cod"), lit(max_items_tracked)
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    # Spark cannot combine an empty set of sketches. Group by a constant so that empty tasks emit no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_codes = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    estimates = merged.select(
        inline(top_codes).alias("cod", "row_estimate"), "total_rows"
    )
    return estimates.filter(col("row_estimate") >= cutoff * col("total_rows"))


def _merge_bucket() -> Column:
    """Assign each partition a first-stage merge bucket, so no single task receives every partition's sketch."""
    return spark_partition_id() % _MERGE_TASKS
