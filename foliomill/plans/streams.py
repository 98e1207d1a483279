"""Queries that read a table's files as a stream and return the resulting sink table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliomill.analytics.refined import totals_over_runs
from foliomill.functions.times import timestamp_ntz_literal
from foliomill.operators.refine import refine, refine_input
from foliomill.plans.refining import DEFAULT_FIRST_RUN_TIME, create_refined_table
from foliomill.sources.payloads import PORTFOLIO_FEED
from foliomill.sources.tables import read_table, stream_folder, stream_table
from foliomill.streaming.landing import (
    keep_current_members,
    keep_hourly_figures,
    ingest_new_fetches,
)
from foliomill.streaming.notifications import (
    keep_live_objects,
    keep_trigger_bursts,
    request_runs,
)
from foliomill.streaming.refining import refine_new_files
from foliomill.workspace import new_scratch_path


def _make_stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base_dir = new_scratch_path(spark, purpose)
    return f"{base_dir}/table", f"{base_dir}/checkpoint"


def refine_new_files_stream(
    spark: SparkSession,
    data_dir: str,
    first_run_until: datetime = DEFAULT_FIRST_RUN_TIME,
) -> DataFrame:
    """Return per-asset totals after two incremental runs, the second of which processes only new files."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    table = create_refined_table(spark)
    input_dir, checkpoint_dir = _make_stream_paths(spark, "arrivals")
    in_first_run = col("arrived_at") < timestamp_ntz_literal(first_run_until)
    table.publish(refine(raw_df, foldable=True).schema)
    for batch_df in map(
        refine_input, (raw_df.filter(in_first_run), raw_df.filter(~in_first_run))
    ):
        batch_df.write.mode("append").parquet(input_dir)
        refine_new_files(
            stream_folder(spark, input_dir, batch_df.schema.toDDL()),
            table,
            checkpoint_dir,
        )
    return totals_over_runs(table.read())


def stream_land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream portfolio payloads into the raw zone and return its contents."""
    payloads_df = stream_table(spark, data_dir, "portfolio_payloads")
    return ingest_new_fetches(
        payloads_df, PORTFOLIO_FEED, *_make_stream_paths(spark, "raw_zone")
    )


def stream_latest_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current members of each index."""
    raw_df = stream_table(spark, data_dir, "raw_portfolio")
    return keep_current_members(raw_df, *_make_stream_paths(spark, "current_members"))


def stream_hourly_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, late-arrival metrics and unparseable weight counts per fetch hour."""
    raw_df = stream_table(spark, data_dir, "raw_portfolio")
    return keep_hourly_figures(raw_df, *_make_stream_paths(spark, "hourly_landing"))


def stream_distinct_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate creation events into one run request per raw file version."""
    notifications_df = stream_table(spark, data_dir, "object_notifications")
    return request_runs(notifications_df, *_make_stream_paths(spark, "run_requests"))


def stream_trigger_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each folder's triggers into bursts that a single refine run could process."""
    notifications_df = stream_table(spark, data_dir, "object_notifications")
    return keep_trigger_bursts(
        notifications_df, *_make_stream_paths(spark, "trigger_bursts")
    )


def stream_live_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects currently in storage, based on creation and removal events."""
    notifications_df = stream_table(spark, data_dir, "object_notifications")
    return keep_live_objects(
        notifications_df, *_make_stream_paths(spark, "live_objects")
    )
