"""Streaming jobs for storage notifications, which may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, when
from pyspark.sql.types import StructType

from foliomill.functions import times
from foliomill.functions.object_keys import (
    CREATED,
    REMOVED,
    parent_prefix,
    object_uri,
    decode_equals_signs,
)
from foliomill.operators.groups import get_max_row_per_key
from foliomill.sinks.partitioned import PartitionedFolder
from foliomill.sinks.sharded import ShardedFolder
from foliomill.sources.notifications import parse_records, get_trigger_records
from foliomill.streaming.runner import (
    for_each_batch,
    use_rocksdb_state_store,
    use_state_partitions,
)

_BURST_KEY_COLUMNS = ["bucket_name", "folder", "shard"]
_BURST_SCHEMA = (
    "bucket_name string, folder string, first_at timestamp_ntz, last_at timestamp_ntz, trigger_count bigint, "
    "first_batch bigint, last_batch bigint, shard int"
)


def request_runs(
    notification_stream: DataFrame, requests_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append one run request per new raw file version and return all requests so far.

    Duplicates can arrive at any time, so deduplication state never expires and is kept on disk. An aggregation
    is used instead of ``dropDuplicates`` because it collapses large numbers of duplicates before the shuffle. Each
    batch writes its own partition, which is overwritten on replay.
    """
    spark = notification_stream.sparkSession
    table = PartitionedFolder(spark, requests_dir, ["batch"])
    keys = ["bucket_name", "object_key", "sequencer"]
    by_version = (
        get_trigger_records(notification_stream)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
    )
    requests = (
        by_version.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(
            *keys, object_uri(col("bucket_name"), col("object_key")).alias("object_uri")
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch.withColumn("batch", lit(batch_id)))

    with use_rocksdb_state_store(spark), use_state_partitions(spark):
        for_each_batch(requests, write_batch, checkpoint_dir, "update")
    return table.read(requests.schema)


def keep_trigger_bursts(
    notification_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    gap_seconds: int = 5 * times.MINUTE,
    shards: int | None = None,
) -> DataFrame:
    """Maintain and return a table of trigger bursts per folder, split on gaps longer than ``gap_seconds``.

    Session windows would require a watermark and drop late data, so the stored bursts serve as state instead:
    a late trigger can extend a burst or merge two. Triggers are pre-aggregated into ``gap_seconds`` time buckets,
    which never span two bursts, so the window function sees at most one row per folder and time bucket. Each batch
    only appends its own bursts; they are merged with earlier ones on read or during shard compaction.
    """
    table = ShardedFolder(
        notification_stream.sparkSession, table_dir, ["folder"], shards
    )
    folder = parent_prefix(decode_equals_signs(col("object_key"))).alias("folder")
    triggers = get_trigger_records(notification_stream).select(
        "bucket_name", folder, "received_at"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        time_bucket = times.time_bucket_index(col("received_at"), gap_seconds).alias(
            "slot"
        )
        counts = batch.groupBy("bucket_name", "folder", time_bucket).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("trigger_count"),
        )
        batch_range = dict.fromkeys(
            ["first_batch", "last_batch"], lit(batch_id).cast("bigint")
        )
        spans = counts.drop("slot").withColumns(
            {**batch_range, "shard": table.shard_of("bucket_name", "folder")}
        )
        table.absorb(spans, deduplicate_and_merge)

    def deduplicate_and_merge(spans: DataFrame) -> DataFrame:
        return _merge_bursts(_deduplicate_replayed_spans(spans), gap_seconds)

    for_each_batch(triggers, write_batch, checkpoint_dir)
    return deduplicate_and_merge(table.read(StructType.fromDDL(_BURST_SCHEMA))).drop(
        "first_batch", "last_batch", "shard"
    )


def _deduplicate_replayed_spans(spans: DataFrame) -> DataFrame:
    """Drop replayed spans and set each remaining span's batch range to the overall range for its folder.

    This prevents double counting. A replayed span is either an exact duplicate or falls in a compacted batch range.
    """
    window = Window.partitionBy(*_BURST_KEY_COLUMNS)
    is_compacted = col("first_batch") < col("last_batch")
    last_compacted_batch = F.max(
        when(is_compacted, col("last_batch")).otherwise(-1)
    ).over(window)
    flagged = spans.distinct().withColumn(
        "counts", is_compacted | (col("last_batch") > last_compacted_batch)
    )
    batch_range = {
        "first_batch": F.min("first_batch").over(window),
        "last_batch": F.max("last_batch").over(window),
    }
    return flagged.filter("counts").drop("counts").withColumns(batch_range)


def _merge_bursts(spans: DataFrame, gap_seconds: int) -> DataFrame:
    window = Window.partitionBy(*_BURST_KEY_COLUMNS).orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "after_gap",
        times.seconds_between(previous_max_end, col("first_at")) > gap_seconds,
    )
    spans = spans.withColumn("burst", count_if("after_gap").over(window))
    bursts = spans.groupBy(*_BURST_KEY_COLUMNS, "first_batch", "last_batch", "burst")
    return bursts.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("trigger_count").alias("trigger_count"),
    ).drop("burst")


def keep_live_objects(
    notification_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    shards: int | None = None,
) -> DataFrame:
    """Maintain and return a table of existing objects, based on the event with the highest sequencer per object.

    Deleted objects are kept as tombstones so that a stale create event cannot restore them. Batch writes are
    append-only. Objects are sharded by folder, so shards for past dates rarely need compaction.
    """
    table = ShardedFolder(
        notification_stream.sparkSession, table_dir, ["object_key"], shards
    )
    event = col("event_name")
    key = decode_equals_signs(col("object_key"))
    changes = (
        parse_records(notification_stream)
        .filter(event.startswith(CREATED) | event.startswith(REMOVED))
        .dropna(subset=["bucket_name", "object_key", "sequencer"])
        .withColumns(
            {
                "object_key": key,
                "folder": parent_prefix(key),
                "is_removed": event.startswith(REMOVED),
            }
        )
        .withColumn("shard", table.shard_of("bucket_name", "folder"))
        .select(
            "bucket_name",
            "object_key",
            "sequencer",
            "size_bytes",
            "is_removed",
            "shard",
        )
    )

    def get_latest_events(events: DataFrame) -> DataFrame:
        key_columns = ["bucket_name", "object_key", "shard"]
        return get_max_row_per_key(
            events, key_columns, ["sequencer", "is_removed", "size_bytes"]
        )

    for_each_batch(
        changes,
        lambda batch, _batch_id: table.absorb(batch, get_latest_events),
        checkpoint_dir,
    )
    return (
        get_latest_events(table.read(changes.schema))
        .filter(~col("is_removed"))
        .drop("is_removed", "shard")
    )
