"""Queries that load, inspect and restore the raw zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliomill.analytics.portfolios import VERSION_KEYS, get_latest_fetch_rows
from foliomill.functions.times import timestamp_ntz_literal
from foliomill.jobs.chain import run_chain
from foliomill.jobs.crawl import crawl
from foliomill.jobs.landing import land, raw_zone, with_origin
from foliomill.jobs.maintenance import merge_new_rows
from foliomill.jobs.refining import backfill
from foliomill.jobs.restore import restore_zone
from foliomill.jobs.versions import VersionedZone
from foliomill.operators.refine import drop_bookkeeping_columns
from foliomill.plans.refining import DEFAULT_RUN_TIME, create_refined_table
from foliomill.quality.files import compute_daily_inventory
from foliomill.sinks.partitioned import make_day_partitioned_folder
from foliomill.sources.payloads import (
    PORTFOLIO_FEED,
    QUOTE_FEED,
    STORAGE_METADATA_COLUMNS,
    Feed,
)
from foliomill.sources.tables import read_table, tables_pattern
from foliomill.workspace import new_scratch_path

_MEMBER_COLUMNS = [field.lower() for field in PORTFOLIO_FEED.fields]


def _land_in_new_zone(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    zone_dir = new_scratch_path(payloads_df.sparkSession, "raw_zone")
    land(payloads_df, feed, zone_dir)
    return raw_zone(payloads_df.sparkSession, zone_dir).read(feed.landed_schema())


def land_portfolio_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land portfolio payloads in a new raw zone, keeping the latest valid fetch per index and day."""
    return _land_in_new_zone(
        read_table(spark, data_dir, "portfolio_payloads"), PORTFOLIO_FEED
    )


def land_quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land quote payloads in a new raw zone, parsing prices and volumes as numbers."""
    return _land_in_new_zone(read_table(spark, data_dir, "quote_payloads"), QUOTE_FEED)


def merge_into_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new fetches into a zone seeded with the latest landed files, and return each row with its origin."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    zone_dir = new_scratch_path(spark, "raw_zone")
    zone = make_day_partitioned_folder(raw_df, zone_dir)
    latest_df = get_latest_fetch_rows(raw_df).select(*VERSION_KEYS, *_MEMBER_COLUMNS)
    zone.append(latest_df)
    report = land(
        read_table(spark, data_dir, "portfolio_payloads"), PORTFOLIO_FEED, zone_dir
    )
    return with_origin(zone.read(latest_df.schema), report)


def payloads_to_refined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the fetched payloads and read the refined table back by name."""
    table = create_refined_table(spark)
    payloads_df = read_table(spark, data_dir, "portfolio_payloads")
    run_chain(payloads_df, PORTFOLIO_FEED, new_scratch_path(spark, "raw_zone"), table)
    return drop_bookkeeping_columns(table.read())


def land_versioned_zone(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 5, 6, 18),
    second_run: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Land two batches in a versioned zone and return its snapshot as of each run.

    A refined table is backfilled from the first batch, and the second batch is merged into it.
    """
    payloads_df = read_table(spark, data_dir, "portfolio_payloads")
    schema = PORTFOLIO_FEED.stored_schema()
    zone = VersionedZone(spark, new_scratch_path(spark, "raw_zone"))
    table = create_refined_table(spark)
    is_first_batch = col("fetched_at") <= timestamp_ntz_literal(first_run)
    zone.land(payloads_df.filter(is_first_batch), PORTFOLIO_FEED, first_run)
    backfill(zone.rows.read(schema), table)
    zone.land(payloads_df.filter(~is_first_batch), PORTFOLIO_FEED, second_run)
    merge_new_rows(zone.rows.read(schema), table)

    columns = [*STORAGE_METADATA_COLUMNS, *PORTFOLIO_FEED.landed_schema().names]
    first_snapshot_df, second_snapshot_df = (
        zone.as_of(run_time, schema).select(
            timestamp_ntz_literal(run_time).alias("as_of"), *columns
        )
        for run_time in (first_run, second_run)
    )
    return first_snapshot_df.union(second_snapshot_df)


def scan_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows partitioned by day and return an inventory of each partition."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    zone = make_day_partitioned_folder(raw_df, new_scratch_path(spark, "raw_zone"))
    zone.append(raw_df)
    return compute_daily_inventory(zone.read(raw_df.schema))


def restore_raw_zone(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 3, 14, 20)
) -> DataFrame:
    """Restore a point-in-time snapshot of the raw zone into a new directory."""
    restored_df = restore_zone(
        read_table(spark, data_dir, "raw_portfolio"),
        moment,
        new_scratch_path(spark, "restored"),
    )
    return restored_df.select(
        "source_key", *VERSION_KEYS, "arrived_at", *_MEMBER_COLUMNS, "is_stale"
    )


def crawl_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the portfolio files and report each column's type conflicts and the number of rows missing it."""
    path_pattern = tables_pattern(data_dir, "raw_portfolio", "raw_portfolio_typed")
    return crawl(spark, path_pattern, new_scratch_path(spark, "schema"))
