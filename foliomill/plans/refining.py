"""Queries that build the refined table and read it back."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from foliomill.analytics.refined import (
    MONTHLY_COMPANY_QUERY,
    asset_history,
    partition_totals,
)
from foliomill.functions.times import to_instant, timestamp_ntz_literal
from foliomill.jobs.maintenance import compact, is_late, merge_late_rows
from foliomill.jobs.refining import backfill, refine_folder
from foliomill.jobs.repair import repair
from foliomill.jobs.runs import refine_logged_runs, refine_notified_runs
from foliomill.operators.refine import (
    GENERATIONS,
    PARTITION_DATE,
    RUN_TIME,
    asset_keys,
    refine,
    drop_bookkeeping_columns,
)
from foliomill.operators.roles import discover_roles
from foliomill.operators.summary import (
    CLASS_COLUMNS,
    MEASURES,
    SEGMENT,
    build_fallback_summary,
)
from foliomill.sinks.refined import RefinedTable
from foliomill.sinks.results import export_results
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN
from foliomill.sources.tables import read_table, table_path, tables_pattern
from foliomill.workspace import new_scratch_path, unique_name

DEFAULT_RUN_TIME = datetime(2025, 5, 19, 12)
DEFAULT_FIRST_RUN_TIME = datetime(2025, 2, 1)


def create_refined_table(spark: SparkSession, by_asset: bool = False) -> RefinedTable:
    """Create an empty refined table with a unique name and scratch directory."""
    return RefinedTable(
        spark, new_scratch_path(spark, "refined"), unique_name("refined"), by_asset
    )


def _refine_once(
    spark: SparkSession, raw_dir: str, run_time: datetime, drifting: bool = False
) -> DataFrame:
    refined_dir = new_scratch_path(spark, "refined")
    table_name = unique_name("refined")
    return refine_folder(
        spark, raw_dir, refined_dir, run_time, table_name=table_name, drifting=drifting
    )


def _build_backfilled_table(spark: SparkSession, data_dir: str) -> RefinedTable:
    table = create_refined_table(spark)
    backfill(read_table(spark, data_dir, "raw_portfolio"), table)
    return table


def _build_table_from_run_log(spark: SparkSession, data_dir: str) -> RefinedTable:
    table = create_refined_table(spark)
    refine_logged_runs(
        read_table(spark, data_dir, "raw_portfolio"),
        read_table(spark, data_dir, "etl_runs"),
        table,
    )
    return table


def refine_portfolio(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the refine job: aggregate raw portfolio files to one row per asset, with date and classification columns."""
    return _refine_once(spark, table_path(data_dir, "raw_portfolio"), run_time)


def refine_quotes(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the refine job on price bars, using the opening price as weight and the volume as quantity."""
    return _refine_once(spark, table_path(data_dir, "raw_quotes"), run_time)


def refine_carteira(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the refine job on files with Portuguese column names, partitioning by company as there is no code column."""
    return _refine_once(spark, table_path(data_dir, "raw_carteira"), run_time)


def refine_positions(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the refine job on fund positions, whose unrecognised schema exercises every fallback."""
    return _refine_once(spark, table_path(data_dir, "raw_positions"), run_time)


def refine_drifting_files(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the refine job on files with schema drift: some store numbers as strings, others as numeric types."""
    path_pattern = tables_pattern(data_dir, "raw_portfolio", "raw_portfolio_typed")
    return _refine_once(spark, path_pattern, run_time, drifting=True)


def degraded_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback summary: the keys of every raw row with constant measures."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    return build_fallback_summary(raw_df, discover_roles(raw_df.columns))


def refine_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the refined table, simulating one end-of-day run per raw partition date."""
    return drop_bookkeeping_columns(_build_backfilled_table(spark, data_dir).read())


def refine_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table by replaying the successful runs in the run log."""
    return drop_bookkeeping_columns(
        _build_table_from_run_log(spark, data_dir).read(), "run_id"
    )


def refine_on_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table, simulating one run per accepted notification."""
    table = create_refined_table(spark)
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    refine_notified_runs(
        raw_df, read_table(spark, data_dir, "object_notifications"), table
    )
    return drop_bookkeeping_columns(table.read(), "notification_id")


def merge_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from on-time files, merge in late-arriving rows, and return the changes."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    table = create_refined_table(spark)
    backfill(raw_df.filter(~is_late()), table)
    return merge_late_rows(raw_df, table)


def compact_refined_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table from the run log and compact it to one row per asset and day."""
    table = _build_table_from_run_log(spark, data_dir)
    compact(table)
    df = table.read()
    return df.select(
        PARTITION_DATE,
        *asset_keys(df),
        GENERATIONS,
        RUN_TIME,
        *MEASURES,
        SEGMENT,
        *CLASS_COLUMNS,
    )


def maintain_asset_partitions(
    spark: SparkSession,
    data_dir: str,
    early_run: datetime = datetime(2025, 4, 30, 20),
    morning_run: datetime = datetime(2025, 5, 19, 8),
    noon_run: datetime = DEFAULT_RUN_TIME,
    morning_arrivals_until: datetime = DEFAULT_FIRST_RUN_TIME,
) -> DataFrame:
    """Return the asset-partitioned table after compacting a day with two runs and backfilling an incomplete day."""
    table = create_refined_table(spark, by_asset=True)
    backfill_date = early_run.date()
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    raw_dir = table_path(data_dir, "raw_portfolio")
    is_backfill_date = col(PARTITION_DATE_COLUMN) == backfill_date
    is_before_cutoff = col("arrived_at") < timestamp_ntz_literal(morning_arrivals_until)
    run_filters = {
        early_run: is_backfill_date
        & (col("arrived_at") < timestamp_ntz_literal(early_run)),
        morning_run: ~is_backfill_date & is_before_cutoff,
        noon_run: ~is_backfill_date & ~is_before_cutoff,
    }
    for run_time, predicate in run_filters.items():
        refine_folder(
            spark,
            raw_dir,
            table.folder.location.path,
            run_time,
            table_name=table.name,
            only=predicate,
        )
    compact(table, noon_run.date(), noon_run.date())
    backfill(raw_df, table, backfill_date, backfill_date)
    refined_df = table.read()
    return refined_df.select(*drop_bookkeeping_columns(refined_df).columns, GENERATIONS)


def repair_refined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the invalid date partitions of an existing refined table and label each row ``kept`` or ``rebuilt``."""
    table = create_refined_table(spark)
    table.append(
        read_table(spark, data_dir, "stored_refined").withColumn(
            RUN_TIME, to_instant(col(RUN_TIME))
        )
    )
    report = repair(read_table(spark, data_dir, "raw_portfolio_typed"), table)
    origin = when(col(PARTITION_DATE).isin(report.rebuilt), "rebuilt").otherwise("kept")
    return drop_bookkeeping_columns(table.read()).withColumn("origin", origin)


def publish_refined_catalog(
    spark: SparkSession,
    data_dir: str,
    first_run_time: datetime = DEFAULT_FIRST_RUN_TIME,
    second_run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return per-partition totals after two runs, each of which publishes the table to the catalog."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    table = create_refined_table(spark, by_asset=True)
    in_first_run = col("arrived_at") < timestamp_ntz_literal(first_run_time)
    table.append(refine(raw_df.filter(in_first_run), first_run_time))
    table.append(refine(raw_df.filter(~in_first_run), second_run_time))
    return partition_totals(table.read())


def lookup_asset_history(
    spark: SparkSession,
    data_dir: str,
    code: str = "DUVRA3",
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Query the stored table with SQL for one asset's daily refined rows over a date range."""
    return asset_history(
        spark, _build_backfilled_table(spark, data_dir).name, code, first_day, last_day
    )


def export_query_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly per-company SQL report on the stored table, export it to CSV, and read it back."""
    parameters = {"table": _build_backfilled_table(spark, data_dir).name}
    results_dir = new_scratch_path(spark, "results")
    return export_results(
        spark, MONTHLY_COMPANY_QUERY, results_dir, name="monthly", parameters=parameters
    )
