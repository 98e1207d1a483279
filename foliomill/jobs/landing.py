"""Land fetched documents in the raw zone, keeping the latest successful fetch per index and day."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import StructType

from foliomill.functions.times import timestamp_ntz_literal
from foliomill.operators.groups import (
    MAX_BROADCAST_BYTES,
    join_lookup,
    broadcast_if_small,
    get_max_row_per_key,
)
from foliomill.sinks.partitioned import PartitionedFolder
from foliomill.sources.payloads import (
    SUCCESS_OUTCOMES,
    Feed,
    build_fetch_log,
    extract_raw_rows,
    with_storage_metadata,
)
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN, FETCHED_AT_COLUMN
from foliomill.sources.tables import empty_dataframe
from foliomill.workspace import checkpoint_with_metrics

logger = logging.getLogger(__name__)

INDEX_DAY_KEYS = ["index_code", PARTITION_DATE_COLUMN]
_BYTES_PER_ID = 24


@dataclass(frozen=True)
class FetchSummary:
    """Checkpointed output of :func:`~foliomill.sources.payloads.build_fetch_log`, with its observed metrics."""

    log: DataFrame
    days: list[date]
    count: int
    failed_count: int
    redelivered_count: int


@dataclass(frozen=True)
class LandingReport:
    """Result of one call to :func:`land`.

    ``landed`` has a row for each index and day that was written, with its ``origin``: ``inserted`` or
    ``replaced``. ``failed`` contains the failed fetches, with their ``outcome``.
    """

    row_count: int
    schema: StructType
    days: list[date]
    landed: DataFrame
    failed: DataFrame
    failed_count: int


def raw_zone(spark: SparkSession, zone_dir: str) -> PartitionedFolder:
    """Return the raw zone dataset, partitioned by date."""
    return PartitionedFolder(
        spark, zone_dir, [PARTITION_DATE_COLUMN], sort_by=["index_code"]
    )


def zone_fetch_log(spark: SparkSession, zone_dir: str) -> PartitionedFolder:
    """Return the log of all fetches processed for a zone, including failures.

    This is the only record of a successful fetch with no results, which must still supersede older fetches.
    """
    return PartitionedFolder(
        spark, f"{zone_dir.rstrip('/')}/_log/fetches", [PARTITION_DATE_COLUMN]
    )


def land(
    payloads_df: DataFrame,
    feed: Feed,
    zone_dir: str,
    arrived_at: datetime | None = None,
) -> LandingReport:
    """Upsert fetched documents into a new or existing raw zone.

    The latest successful fetch for an index and day replaces all its existing rows, unless those are newer. Other
    indices are preserved, so calls are idempotent and order-independent. A partition is rewritten only if existing
    rows are replaced. Fetches are deduplicated on metadata alone, and results are extracted only from those
    selected. Rows get their file's key and ``arrived_at`` (default: now); a reprocessed fetch keeps its original
    arrival time.
    """
    spark = payloads_df.sparkSession
    zone = raw_zone(spark, zone_dir)
    fetches = classify_fetches(payloads_df)
    zone.finish_rewrites()

    is_successful = col("outcome").isin(*SUCCESS_OUTCOMES)
    logged_df = zone_fetch_log(spark, zone_dir).read(fetches.log.schema, fetches.days)
    # A zone written by another process may have missing or extra columns; keep the union of both schemas.
    existing_df = empty_dataframe(spark, feed.stored_schema()).unionByName(
        zone.read(only=fetches.days), allowMissingColumns=True
    )
    landed_df, [days, replaced_days, row_count, reprocessed_count] = (
        checkpoint_with_metrics(
            _get_latest_fetches(
                fetches.log.filter(is_successful),
                logged_df.filter(is_successful),
                existing_df,
            ),
            collect_set(PARTITION_DATE_COLUMN),
            collect_set(when(col("origin") == "replaced", col(PARTITION_DATE_COLUMN))),
            F.sum("row_count"),
            F.count("first_arrival"),
        )
    )
    incoming_df = extract_raw_rows(
        select_fetch_payloads(payloads_df, fetches, landed_df), feed
    )
    arrival_ts = arrival_time(arrived_at)
    if reprocessed_count:
        incoming_df = incoming_df.join(
            landed_df.select("fetch_id", "first_arrival").dropna(), "fetch_id", "left"
        )
        arrival_ts = coalesce("first_arrival", arrival_ts)
    incoming_df = with_storage_metadata(
        incoming_df.withColumn("arrived_at", arrival_ts).drop("first_arrival")
    )

    needs_rewrite = col(PARTITION_DATE_COLUMN).isin(replaced_days)
    if replaced_days:
        unchanged_df = join_lookup(
            existing_df.filter(needs_rewrite),
            landed_df.select(*INDEX_DAY_KEYS),
            INDEX_DAY_KEYS,
            "left_anti",
        )
        zone.rewrite(
            unchanged_df.unionByName(
                incoming_df.filter(needs_rewrite), allowMissingColumns=True
            ),
            replaced_days,
        )
    zone.append(
        incoming_df.filter(
            col(PARTITION_DATE_COLUMN).isin(set(days) - set(replaced_days))
        )
    )
    return finalize_landing(fetches, feed, zone_dir, landed_df, days, row_count or 0)


def classify_fetches(payloads_df: DataFrame) -> FetchSummary:
    """Parse each document once to determine its outcome, and checkpoint only the resulting fetch log."""
    failed_count = count_if(~col("outcome").isin(*SUCCESS_OUTCOMES))
    redelivered_count = count_if(col("deliveries") > 1)
    log_df, metrics = checkpoint_with_metrics(
        build_fetch_log(payloads_df),
        collect_set(PARTITION_DATE_COLUMN),
        F.count("*"),
        failed_count,
        redelivered_count,
    )
    return FetchSummary(log_df, *metrics)


def select_fetch_payloads(
    payloads_df: DataFrame, fetches: FetchSummary, selected_df: DataFrame
) -> DataFrame:
    """Return the payloads of the fetches in ``selected_df``, deduplicated by ``fetch_id``.

    To avoid shuffling document bodies, broadcast the selected IDs if all IDs fit within the broadcast limit.
    Otherwise anti-join on the excluded IDs, normally the smaller set, and broadcast those if they fit.
    """
    if fetches.count * _BYTES_PER_ID <= MAX_BROADCAST_BYTES:
        documents_df = payloads_df.join(
            broadcast(selected_df.select("fetch_id")), "fetch_id", "left_semi"
        )
    else:
        excluded_ids_df = fetches.log.join(selected_df, "fetch_id", "left_anti").select(
            "fetch_id"
        )
        documents_df = payloads_df.join(
            broadcast_if_small(excluded_ids_df), "fetch_id", "left_anti"
        )
    return (
        documents_df.dropDuplicates(["fetch_id"])
        if fetches.redelivered_count
        else documents_df
    )


def arrival_time(moment: datetime | None) -> Column:
    """Return the arrival time as a UTC ``timestamp_ntz`` literal, defaulting to now."""
    return timestamp_ntz_literal(moment or datetime.now(timezone.utc))


def finalize_landing(
    fetches: FetchSummary,
    feed: Feed,
    zone_dir: str,
    landed_df: DataFrame,
    days: list[date],
    row_count: int,
) -> LandingReport:
    """Append new fetches to the zone's fetch log, log a summary and return the landing report."""
    fetch_log = zone_fetch_log(landed_df.sparkSession, zone_dir)
    fetch_log.append(
        fetches.log.join(
            fetch_log.read(fetches.log.schema, fetches.days), "fetch_id", "left_anti"
        )
    )
    failed_df = fetches.log.filter(~col("outcome").isin(*SUCCESS_OUTCOMES))
    report = LandingReport(
        row_count,
        feed.stored_schema(),
        sorted(days),
        landed_df,
        failed_df,
        fetches.failed_count,
    )
    logger.info(
        "%s: landed %d rows of %d columns",
        feed.name,
        report.row_count,
        len(report.schema),
    )
    if report.failed_count:
        logger.warning(
            "%s: %d fetches failed, see %s",
            feed.name,
            report.failed_count,
            fetch_log.location.path,
        )
    return report


def with_origin(zone_df: DataFrame, report: LandingReport) -> DataFrame:
    """Add an ``origin`` column marking each row as ``inserted``, ``replaced`` or ``kept``, based on ``report``."""
    is_affected = col(PARTITION_DATE_COLUMN).isin(report.days)
    affected_df = join_lookup(
        zone_df.filter(is_affected),
        report.landed.select(*INDEX_DAY_KEYS, "origin"),
        INDEX_DAY_KEYS,
        "left",
    )
    combined_df = affected_df.unionByName(
        zone_df.filter(~is_affected), allowMissingColumns=True
    )
    return combined_df.fillna("kept", ["origin"])


def _get_latest_fetches(
    fetches: DataFrame, logged_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the latest of ``fetches`` per index and day, unless superseded by the log or existing rows."""
    candidates_df = fetches.withColumn("is_here", lit(True)).unionByName(
        logged_df.withColumn("is_here", lit(False))
    )
    latest_df = get_max_row_per_key(
        candidates_df,
        INDEX_DAY_KEYS,
        ["fetched_at", "fetch_id", "is_here", "row_count"],
    )
    existing_versions_df = existing_df.groupBy(*INDEX_DAY_KEYS).agg(
        F.max(FETCHED_AT_COLUMN).alias("stored_at"),
        F.max("fetch_id").alias("stored_id"),
        F.max("arrived_at").alias("arrival"),
    )
    is_new = col("stored_at").isNull()
    origin = when(is_new, "inserted").otherwise("replaced").alias("origin")
    first_arrival = when(col("stored_id") == col("fetch_id"), col("arrival")).alias(
        "first_arrival"
    )
    return (
        latest_df.filter("is_here")
        .join(existing_versions_df, INDEX_DAY_KEYS, "left")
        .filter(is_new | (col("fetched_at") >= col("stored_at")))
        .select(*INDEX_DAY_KEYS, "fetch_id", "row_count", origin, first_arrival)
    )
