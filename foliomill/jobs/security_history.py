"""Slowly changing dimension (SCD Type 2) tracking each security's company name and share type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit, struct
from pyspark.sql.types import StructType

from foliomill.operators.groups import get_max_row_per_key, get_mode_per_key
from foliomill.sinks.partitioned import PartitionedFolder, WriteMetrics
from foliomill.sinks.sharded import ShardedFolder
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN
from foliomill.workspace import checkpoint_dataframe, checkpoint_with_metrics

_KEY_COLUMNS = ["cod", "version_number"]
_ATTRIBUTE_COLUMNS = [
    "valid_from",
    "valid_to",
    "asset",
    "type",
    "days_seen",
    "last_seen",
]
_STORED_SCHEMA = (
    "cod string, version_number int, shard int, load bigint, "
    "valid_from date, valid_to date, asset string, type string, days_seen bigint, last_seen date"
)


class SecurityHistory:
    """SCD Type 2 table with one row per security and period of unchanged attributes.

    A merge appends only changed versions, so closed versions are not rewritten. Daily snapshots are also stored
    so that a security's history can be rebuilt when data arrives late.
    """

    def __init__(
        self, spark: SparkSession, path: str, shards: int | None = None
    ) -> None:
        self.versions = ShardedFolder(
            spark, f"{path.rstrip('/')}/versions", _KEY_COLUMNS, shards
        )
        self.days = PartitionedFolder(
            spark, f"{path.rstrip('/')}/days", [PARTITION_DATE_COLUMN], sort_by=["cod"]
        )

    def read(self) -> DataFrame:
        """Return all versions. ``valid_to`` is the next version's start date, or null for the current version."""
        live_versions = self._latest().dropna(subset=["valid_from"])
        return live_versions.select(
            "cod",
            "valid_from",
            "valid_to",
            "asset",
            "type",
            "version_number",
            "days_seen",
        )

    def merge(self, raw_df: DataFrame) -> WriteMetrics:
        """Upsert complete days of raw portfolio rows, in any order. Reloading a day replaces its previous load.

        Each security takes its most frequent name and type for the day. The merge is idempotent.
        """
        self.days.finish_rewrites()
        valid_df = raw_df.dropna(subset=["cod", "asset", "type"])
        new_snapshots = checkpoint_dataframe(
            get_mode_per_key(
                valid_df, ["cod", PARTITION_DATE_COLUMN], ["asset", "type"]
            )
        )
        affected_versions = self._latest().join(
            new_snapshots.groupBy("cod").agg(
                F.min(PARTITION_DATE_COLUMN).alias("first_day")
            ),
            "cod",
        )
        is_backfill = col("first_day") <= col("last_seen")
        affected_versions, [last_load_id, backfill_count] = checkpoint_with_metrics(
            affected_versions, F.max("load"), count_if(is_backfill)
        )
        old_versions = affected_versions.dropna(subset=["valid_from"]).select(
            *_KEY_COLUMNS, *_ATTRIBUTE_COLUMNS
        )

        base_periods = old_versions
        if backfill_count:
            backfill_codes = affected_versions.filter(is_backfill).select("cod")
            retained_snapshots = _exclude_days(
                self.days.read(new_snapshots.schema).join(
                    backfill_codes, "cod", "left_semi"
                ),
                new_snapshots,
            )
            base_periods = _append_daily_periods(
                old_versions.join(backfill_codes, "cod", "left_anti"),
                retained_snapshots,
            )
        new_versions = _merge_adjacent_periods(
            _append_daily_periods(base_periods, new_snapshots)
        )
        # A version that no longer exists is deleted with a tombstone: a row whose attributes are all null.
        comparison_df = new_versions.join(
            old_versions.select(
                *_KEY_COLUMNS, struct(*_ATTRIBUTE_COLUMNS).alias("before")
            ),
            _KEY_COLUMNS,
            "full",
        )
        changes = comparison_df.filter(
            ~struct(*_ATTRIBUTE_COLUMNS).eqNullSafe(col("before"))
        ).withColumns(
            {
                "shard": self.versions.shard_of("cod"),
                "load": lit((last_load_id or 0) + 1).cast("bigint"),
            }
        )
        write_metrics = self.versions.absorb(changes, _get_latest_loads)
        self.days.merge(
            new_snapshots,
            lambda existing, incoming: _exclude_days(existing, incoming).unionByName(
                incoming
            ),
        )
        return write_metrics

    def _latest(self) -> DataFrame:
        return _get_latest_loads(self.versions.read(StructType.fromDDL(_STORED_SCHEMA)))


def _get_latest_loads(versions: DataFrame) -> DataFrame:
    return get_max_row_per_key(
        versions, [*_KEY_COLUMNS, "shard"], ["load", *_ATTRIBUTE_COLUMNS]
    )


def _exclude_days(snapshots: DataFrame, excluded_snapshots: DataFrame) -> DataFrame:
    return snapshots.join(
        excluded_snapshots, ["cod", PARTITION_DATE_COLUMN], "left_anti"
    )


def _append_daily_periods(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Append each daily snapshot as a single-day period."""
    daily_periods = snapshots.withColumns(
        {
            "valid_from": col(PARTITION_DATE_COLUMN),
            "last_seen": col(PARTITION_DATE_COLUMN),
            "days_seen": lit(1),
        }
    )
    return periods.unionByName(daily_periods, allowMissingColumns=True)


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge consecutive periods with equal attributes. Each security's window is bounded by one period per day."""
    window = Window.partitionBy("cod").orderBy("valid_from")
    attributes = struct("asset", "type")
    flagged_df = periods.withColumn(
        "starts", ~attributes.eqNullSafe(lag(attributes).over(window))
    )
    numbered_df = flagged_df.withColumn(
        "version_number", count_if("starts").over(window).cast("int")
    )
    versions = numbered_df.groupBy(*_KEY_COLUMNS, "asset", "type").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("last_seen").alias("last_seen"),
        F.sum("days_seen").alias("days_seen"),
    )
    return versions.withColumn("valid_to", lead("valid_from").over(window))
