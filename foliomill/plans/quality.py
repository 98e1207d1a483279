"""Data quality queries for fetched payloads and landed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foliomill.analytics.portfolios import VERSION_KEYS
from foliomill.jobs.quarantine import quarantine
from foliomill.quality import fetches, files, parsing
from foliomill.quality.audit import audit_days
from foliomill.quality.faults import QualityChecks, portfolio_checks, quote_checks
from foliomill.sources.payloads import FEEDS
from foliomill.sources.tables import read_table
from foliomill.workspace import new_scratch_path

ROLE_TABLES = (
    "raw_portfolio",
    "raw_portfolio_typed",
    "raw_carteira",
    "raw_positions",
    "raw_quotes",
    "orders",
)


def _read_payloads_by_feed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, f"{name}_payloads") for name in FEEDS}


def _quarantine_invalid_rows(rows: DataFrame, checks: QualityChecks) -> DataFrame:
    output_dir = new_scratch_path(rows.sparkSession, "quarantine")
    return quarantine(
        rows, checks, f"{output_dir}/clean", f"{output_dir}/rejected"
    ).rejected


def parse_portfolio_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's parsed weight and quantity alongside the source strings."""
    parsed_df = parsing.with_parsed_numbers(
        read_table(spark, data_dir, "raw_portfolio")
    )
    return parsed_df.select(
        *VERSION_KEYS, "cod", "part", "theoricalqty", "weight", "quantity"
    )


def parse_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contribution of defaults to each day's totals and the number of unparseable values."""
    return parsing.compute_daily_parse_quality(
        read_table(spark, data_dir, "raw_portfolio")
    )


def text_rules_on_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in daily totals caused by applying text parsing rules to numeric columns."""
    return parsing.compute_text_parsing_impact(
        read_table(spark, data_dir, "raw_portfolio_typed")
    )


def discover_column_roles(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ROLE_TABLES
) -> DataFrame:
    """Report the weight, quantity and key columns the refine step would infer for each table, with totals."""
    return parsing.build_role_report(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split portfolio rows into valid and rejected sets, and return the rejected rows with their reasons."""
    rejected_df = _quarantine_invalid_rows(
        read_table(spark, data_dir, "raw_portfolio"), portfolio_checks()
    )
    return rejected_df.select(
        "source_key", "data_processamento", "cod", "part", "theoricalqty", "reasons"
    )


def validate_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split price bars into valid and rejected sets, and return the rejected bars with their reasons."""
    rejected_df = _quarantine_invalid_rows(
        read_table(spark, data_dir, "raw_quotes"), quote_checks()
    )
    value_columns = ["prcabert", "prcfchmt", "prcmax", "prcmin", "voltot"]
    return rejected_df.select(
        "cod", "data_particao", "data_processamento", *value_columns, "reasons"
    )


def check_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed file has weights summing to 100 percent and no duplicate codes."""
    return files.weight_totals(read_table(spark, data_dir, "raw_portfolio"))


def missing_landing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing trading days to refetch for each index."""
    return files.find_landing_gaps(read_table(spark, data_dir, "raw_portfolio"))


def refetch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive versions of each daily file overwritten by a refetch."""
    return files.diff_versions(read_table(spark, data_dir, "raw_portfolio"))


def landing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch from either feed can be ingested, with its row and column counts."""
    return fetches.compute_fetch_metrics(_read_payloads_by_feed(spark, data_dir))


def find_truncated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches that returned fewer index members than the total declared by the source."""
    return fetches.find_truncated_fetches(
        read_table(spark, data_dir, "portfolio_payloads")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in each feed to detect schema drift."""
    return fetches.compute_field_drift(_read_payloads_by_feed(spark, data_dir))


def audit_refined_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a stored refined table with its raw rows by day. Days whose verdict is not ``ok`` need a backfill."""
    return audit_days(
        read_table(spark, data_dir, "raw_portfolio_typed"),
        read_table(spark, data_dir, "stored_refined"),
    )
