"""Queries on storage notifications and the runs they trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliomill.quality.deliveries import (
    compute_backlog_at_runs,
    compute_daily_filter_counts,
    compute_file_status,
    reconcile_objects,
)
from foliomill.sources.notifications import get_dispatch_decisions, parse_records
from foliomill.sources.tables import read_table


def notification_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse notifications into one row per record, with the object's full URI."""
    return parse_records(read_table(spark, data_dir, "object_notifications")).drop(
        "received_at"
    )


def dispatch_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each notification triggers a refine run, and for which object."""
    return get_dispatch_decisions(
        read_table(spark, data_dir, "object_notifications")
    ).drop("received_at")


def filter_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of events accepted and rejected by the bucket's event filter, with rejection reasons."""
    return compute_daily_filter_counts(
        read_table(spark, data_dir, "object_notifications")
    )


def reconcile_notifications(
    spark: SparkSession, data_dir: str, bucket: str = "example-raw-zone"
) -> DataFrame:
    """Reconcile landed files with creation events to find files without an event and events without a file."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    return reconcile_objects(
        raw_df, read_table(spark, data_dir, "object_notifications"), bucket
    )


def bookmark_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which run processed each landed file, its wait time, and how many runs failed while it was pending."""
    return compute_file_status(
        read_table(spark, data_dir, "raw_portfolio"),
        read_table(spark, data_dir, "etl_runs"),
    )


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog at each logged run: pending file and row counts, and the earliest pending arrival."""
    return compute_backlog_at_runs(
        read_table(spark, data_dir, "raw_portfolio"),
        read_table(spark, data_dir, "etl_runs"),
    )
