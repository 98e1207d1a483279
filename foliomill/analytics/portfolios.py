"""Build deduplicated daily portfolios from raw data, which contains every version of every file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by

from foliomill.functions.numbers import quantity_from_text, weight_from_text
from foliomill.operators.groups import join_lookup, broadcast_if_small
from foliomill.operators.skew import GroupOperations, split_hot_keys
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN, FETCHED_AT_COLUMN

PORTFOLIO_KEYS = ["index_code", PARTITION_DATE_COLUMN]
VERSION_KEYS = [*PORTFOLIO_KEYS, FETCHED_AT_COLUMN]


def apply_per_index(
    raw: DataFrame, transform: Callable[[DataFrame, GroupOperations], DataFrame]
) -> DataFrame:
    """Apply a per-index transformation with skew handling, since one index or even one file can dominate the table."""
    return split_hot_keys(raw, "index_code", ["cod", FETCHED_AT_COLUMN], transform)


def get_latest_listings(raw: DataFrame, groups: GroupOperations) -> DataFrame:
    """Apply :func:`deduplicate_codes` and keep the latest fetch per index and day, even if all its codes are null."""
    versions = groups.with_aggregates(
        deduplicate_codes(raw, VERSION_KEYS),
        PORTFOLIO_KEYS,
        {"last_fetch": F.max(FETCHED_AT_COLUMN)},
    )
    return versions.filter(col(FETCHED_AT_COLUMN) == col("last_fetch")).drop(
        FETCHED_AT_COLUMN, "last_fetch"
    )


def members(raw: DataFrame, groups: GroupOperations) -> DataFrame:
    """Return one row per non-null code in each portfolio's latest fetch."""
    return get_latest_listings(raw, groups).filter(isnotnull("cod"))


def deduplicate_codes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key and code, with the maximum ``weight`` and ``quantity`` and the minimum ``segment``.

    Spark prunes any aggregates the caller does not use.
    """
    return df.groupBy(*keys, "cod").agg(
        F.max(weight_from_text(col("part"))).alias("weight"),
        F.max(quantity_from_text(col("theoricalqty"))).alias("quantity"),
        F.min("segment").alias("segment"),
    )


def get_latest_fetch_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows from the latest fetch per index and day. Only the few refetched days need a lookup entry."""
    fetches = raw.groupBy(*PORTFOLIO_KEYS).agg(
        F.min(FETCHED_AT_COLUMN).alias("first_fetch"),
        F.max(FETCHED_AT_COLUMN).alias("last_fetch"),
    )
    refetched = fetches.filter(col("first_fetch") < col("last_fetch")).drop(
        "first_fetch"
    )
    with_last_fetch = join_lookup(
        raw, broadcast_if_small(refetched), PORTFOLIO_KEYS, "left"
    )
    return with_last_fetch.filter(
        isnull("last_fetch") | (col(FETCHED_AT_COLUMN) == col("last_fetch"))
    ).drop("last_fetch")


def get_period_end_rows(raw: DataFrame, *period_cols: str) -> DataFrame:
    """Return raw rows from the latest fetch of each index's last day, overall or per ``period_cols`` group."""
    latest_versions = (
        raw.groupBy(*PORTFOLIO_KEYS, *period_cols)
        .agg(F.max(FETCHED_AT_COLUMN).alias("last_fetch"))
        .groupBy("index_code", *period_cols)
        .agg(
            F.max(PARTITION_DATE_COLUMN).alias(PARTITION_DATE_COLUMN),
            max_by("last_fetch", PARTITION_DATE_COLUMN).alias(FETCHED_AT_COLUMN),
        )
    )
    return join_lookup(
        raw,
        broadcast_if_small(latest_versions.select(*VERSION_KEYS)),
        VERSION_KEYS,
        "left_semi",
    )
