"""Streaming jobs for raw zone ingestion and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from foliomill.analytics.portfolios import get_period_end_rows
from foliomill.functions import times
from foliomill.functions.numbers import quantity_from_text, weight_from_text
from foliomill.jobs.landing import land, raw_zone
from foliomill.sinks.partitioned import PartitionedFolder
from foliomill.sinks.sharded import ShardedFolder
from foliomill.sources.payloads import Feed
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN, FETCHED_AT_COLUMN
from foliomill.streaming.runner import for_each_batch, use_state_partitions

# Keep this low: hourly state is under a million rows per century, and every state store commits on every batch.
_HOURLY_STATE_PARTITIONS = 4


def ingest_new_fetches(
    payload_stream: DataFrame, feed: Feed, zone_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Ingest new payloads into the raw zone and return its contents. Failed fetches go to the zone's fetch log."""
    for_each_batch(
        payload_stream,
        lambda batch, _batch_id: land(batch, feed, zone_dir),
        checkpoint_dir,
    )
    return raw_zone(payload_stream.sparkSession, zone_dir).read(feed.landed_schema())


def keep_current_members(
    raw_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    shards: int | None = None,
) -> DataFrame:
    """Maintain and return a table of each index's members as of its latest file.

    Each batch appends its own latest versions. Reads select the latest version overall and the maximum values within
    it, so ordering, batch boundaries and replays do not affect the result. Compaction deletes former members. Rows
    with a null code are stored but not returned, because a file with only such rows must still supersede older ones.
    """
    table = ShardedFolder(raw_stream.sparkSession, table_dir, ["index_code"], shards)
    key_columns = [
        "index_code",
        "cod",
        PARTITION_DATE_COLUMN,
        FETCHED_AT_COLUMN,
        "shard",
    ]
    holdings = raw_stream.withColumn("shard", table.shard_of("index_code")).select(
        *key_columns,
        weight_from_text(col("part")).alias("weight"),
        quantity_from_text(col("theoricalqty")).alias("quantity"),
    )

    def get_latest_members(df: DataFrame) -> DataFrame:
        members = get_period_end_rows(df).groupBy(*key_columns)
        return members.agg(
            F.max("weight").alias("weight"), F.max("quantity").alias("quantity")
        )

    for_each_batch(
        holdings,
        lambda batch, _batch_id: table.absorb(batch, get_latest_members),
        checkpoint_dir,
    )
    return (
        get_latest_members(table.read(holdings.schema))
        .dropna(subset=["cod"])
        .drop("shard")
    )


def keep_hourly_figures(
    raw_stream: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Maintain and return a table of row counts, arrival delays and unparseable weight counts per fetch hour.

    No watermark is used, because rows must be counted however late they arrive. The state is one small row
    per hour, and each batch upserts the new totals for the hours it changed.
    """
    table = PartitionedFolder(
        raw_stream.sparkSession, table_dir, ["month_start"], sort_by=["hour_start"]
    )
    fetched_at = col(FETCHED_AT_COLUMN)
    delay = times.seconds_between(fetched_at, col("arrived_at"))
    hourly = raw_stream.groupBy(
        times.time_bucket_index(fetched_at, times.HOUR).alias("hour")
    ).agg(
        count("*").alias("row_count"),
        count_if(delay > times.HOUR).alias("late_rows"),
        floor(F.max(delay)).cast("bigint").alias("max_delay_seconds"),
        count_if(weight_from_text(col("part")).isNull()).alias("unreadable_weights"),
    )
    hour_start = times.time_bucket_start(col("hour"), times.HOUR)
    metrics = hourly.select(
        hour_start.alias("hour_start"),
        *hourly.columns[1:],
        times.month_start(hour_start),
    )

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, "hour_start", "left_anti").unionByName(updates)

    with use_state_partitions(raw_stream.sparkSession, _HOURLY_STATE_PARTITIONS):
        for_each_batch(
            metrics,
            lambda batch, _batch_id: table.merge(batch, upsert),
            checkpoint_dir,
            "update",
        )
    return table.read(metrics.schema).drop("month_start")
