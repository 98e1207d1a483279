"""Versioned raw zone that retains every file version for point-in-time reads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count_if, isnull, when
from pyspark.sql.types import StructType

from foliomill.functions.times import timestamp_ntz_literal
from foliomill.jobs.landing import (
    INDEX_DAY_KEYS,
    LandingReport,
    arrival_time,
    select_fetch_payloads,
    raw_zone,
    finalize_landing,
    classify_fetches,
)
from foliomill.operators.groups import broadcast_if_small, get_max_row_per_key
from foliomill.sinks.partitioned import PartitionedFolder
from foliomill.sources.payloads import (
    SUCCESS_OUTCOMES,
    Feed,
    extract_raw_rows,
    source_key,
    with_storage_metadata,
)
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN
from foliomill.workspace import checkpoint_with_metrics

_VERSIONS_SCHEMA = f"fetch_id bigint, source_key string, fetched_at timestamp_ntz, arrived_at timestamp_ntz, {PARTITION_DATE_COLUMN} date"


class VersionedZone:
    """Append-only daily partitions with a log of file versions.

    An empty version is recorded only in the log, but must still supersede older versions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rows = raw_zone(spark, path)
        self.versions = PartitionedFolder(
            spark, f"{self.rows.location.path}/_log/versions", [PARTITION_DATE_COLUMN]
        )
        self._versions_schema = StructType.fromDDL(_VERSIONS_SCHEMA)

    def land(
        self, payloads: DataFrame, feed: Feed, arrived_at: datetime | None = None
    ) -> LandingReport:
        """Store the latest successful fetch per index and day in ``payloads`` as a new file version.

        A replayed fetch keeps its original arrival time, and only rows missing after an interrupted run are written.
        """
        fetches = classify_fetches(payloads)
        successful_fetches = fetches.log.filter(col("outcome").isin(*SUCCESS_OUTCOMES))
        latest_fetches = get_max_row_per_key(
            successful_fetches, INDEX_DAY_KEYS, ["fetched_at", "fetch_id", "row_count"]
        )
        existing_versions = self.versions.read(
            self._versions_schema, fetches.days
        ).select("fetch_id", "arrived_at")
        metadata_columns = {
            "origin": when(isnull("arrived_at"), "inserted").otherwise("kept"),
            "source_key": source_key(),
            "arrived_at": coalesce("arrived_at", arrival_time(arrived_at)),
        }
        is_new = col("origin") == "inserted"
        landed_fetches = latest_fetches.join(
            existing_versions, "fetch_id", "left"
        ).withColumns(metadata_columns)
        landed_fetches, [partition_dates, replay_count] = checkpoint_with_metrics(
            landed_fetches, collect_set(PARTITION_DATE_COLUMN), count_if(~is_new)
        )
        self.versions.append(
            landed_fetches.filter(is_new).select(self._versions_schema.names)
        )

        raw_df = extract_raw_rows(
            select_fetch_payloads(payloads, fetches, landed_fetches), feed
        )
        raw_df = with_storage_metadata(
            raw_df.join(
                broadcast_if_small(landed_fetches.select("fetch_id", "arrived_at")),
                "fetch_id",
            )
        )
        if replay_count:
            raw_df = raw_df.join(
                self.rows.read(raw_df.schema, partition_dates),
                ["fetch_id", "result_index"],
                "left_anti",
            )
        write_metrics = self.rows.append(raw_df)
        return finalize_landing(
            fetches,
            feed,
            self.rows.location.path,
            landed_fetches,
            partition_dates,
            write_metrics.rows,
        )

    def as_of(self, timestamp: datetime, schema: StructType | None = None) -> DataFrame:
        """Return the rows of each file's latest fetch among the versions that had arrived by ``timestamp``."""
        has_arrived = col("arrived_at") <= timestamp_ntz_literal(timestamp)
        versions = self.versions.read(self._versions_schema).filter(has_arrived)
        latest_versions = get_max_row_per_key(
            versions, ["source_key"], ["fetched_at", "fetch_id"]
        )
        # Most files have a single version, so the superseded versions are the cheaper set to broadcast.
        superseded_ids = broadcast_if_small(
            versions.join(latest_versions, "fetch_id", "left_anti").select("fetch_id")
        )
        return (
            self.rows.read(schema)
            .filter(has_arrived)
            .join(superseded_ids, "fetch_id", "left_anti")
        )
