"""Queries on index composition and how it changes over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliomill.analytics import composition, links, membership, refined, sketches
from foliomill.jobs.security_history import SecurityHistory
from foliomill.operators.refine import refine_days
from foliomill.sinks.partitioned import PartitionedFolder
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN
from foliomill.sources.tables import read_table
from foliomill.workspace import new_scratch_path


def _read_raw_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_portfolio")


def _build_daily_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    # These reports do not use the sector, and dropping it before refining avoids sorting the raw rows.
    return refine_days(_read_raw_portfolio(spark, data_dir).drop("segment"))


def top_assets_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten securities by weight for each day of refined data."""
    return refined.heaviest_assets(_build_daily_refined(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refined rows by month, weight class and quantity class, with subtotals."""
    return refined.class_cube(_build_daily_refined(spark, data_dir))


def share_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily refined weight by share class: common, preferred, units and other."""
    return refined.share_class_weights(_build_daily_refined(spark, data_dir))


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weight class transitions between consecutive portfolios, by month."""
    return membership.compute_monthly_class_transitions(
        _read_raw_portfolio(spark, data_dir)
    )


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's weight history, with weight changes and a 30-day moving average."""
    return membership.compute_weight_history(_read_raw_portfolio(spark, data_dir))


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly weight turnover of each index."""
    return membership.compute_monthly_turnover(_read_raw_portfolio(spark, data_dir))


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the securities that entered or left each index."""
    return membership.find_entries_and_exits(_read_raw_portfolio(spark, data_dir))


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous membership periods for each security and index."""
    return membership.compute_membership_periods(_read_raw_portfolio(spark, data_dir))


def segment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each daily portfolio by sector, imputing missing sectors from other files."""
    return composition.compute_sector_breakdown(_read_raw_portfolio(spark, data_dir))


def index_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight concentration metrics for each daily portfolio."""
    return composition.compute_concentration(_read_raw_portfolio(spark, data_dir))


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily portfolio with member weights capped at 20 percent."""
    return composition.cap_weights(_read_raw_portfolio(spark, data_dir))


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group security codes by issuer across share classes, renames and code changes."""
    return links.resolve_issuers(_read_raw_portfolio(spark, data_dir))


def similar_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of indices whose member sets have high Jaccard similarity."""
    return links.find_similar_index_pairs(_read_raw_portfolio(spark, data_dir))


def security_history(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2025, 2, 1)
) -> DataFrame:
    """Build the SCD Type 2 history of security names and share types from an initial load and an incremental merge."""
    raw_df = _read_raw_portfolio(spark, data_dir)
    history = SecurityHistory(spark, new_scratch_path(spark, "security_history"))
    history.merge(raw_df.filter(col(PARTITION_DATE_COLUMN) < second_load_from))
    history.merge(raw_df.filter(col(PARTITION_DATE_COLUMN) >= second_load_from))
    return history.read()


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight quantiles by month and sector for comparison with the fixed class thresholds."""
    return sketches.estimate_weight_quantiles(_read_raw_portfolio(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of securities, indices and memberships per period from stored daily sketches."""
    daily_sketches_df = sketches.build_daily_coverage_sketches(
        _read_raw_portfolio(spark, data_dir)
    )
    sketch_store = PartitionedFolder(
        spark, new_scratch_path(spark, "coverage"), [PARTITION_DATE_COLUMN]
    )
    sketch_store.replace(daily_sketches_df)
    return sketches.estimate_coverage_by_period(
        sketch_store.read(daily_sketches_df.schema)
    )


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the securities that account for at least 0.2% of all rows, with approximate counts."""
    return sketches.find_frequent_codes(_read_raw_portfolio(spark, data_dir))
