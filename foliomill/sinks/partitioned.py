"""A partitioned Parquet dataset that supports append, partition overwrite and merge."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import StructType

from foliomill.session import batched_listing, using_settings
from foliomill.sinks.small_files import NULL_PARTITION, append_small_files
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN
from foliomill.sources.tables import has_split_per_core, empty_dataframe
from foliomill.storage import StoragePath
from foliomill.workspace import checkpoint_with_metrics, unique_name

PartitionValue = date | int

# Spark's reader ignores names that start with an underscore.
_STAGING_DIR = "_rewrites"
_COVERING_MARKER = "_COVERING"
_STAGED_MARKER = "_STAGED"
_APPLIED_MARKER = "_APPLIED"

# Directory creation dominates small writes, so spread them across all cores regardless of data size.
_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# With one open writer per partition, a task can skip sorting. It falls back to sorting above this limit.
_IN_PLACE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Parquet has page-level checksums, so Hadoop's checksum sidecar files are unnecessary on a local disk.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "partitionOverwriteMode": "dynamic",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class WriteMetrics:
    """Row count and partition values observed during a write."""

    rows: int
    partitions: frozenset[PartitionValue]


def collect_partition_values(df: DataFrame, column: str) -> list[PartitionValue]:
    """Return the sorted, distinct partition values (dates or shards) in ``df``."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


class PartitionedFolder:
    """A Snappy Parquet dataset with Hive-style ``column=value`` partitions. Supports one writer at a time.

    The first partition column is a date or a small integer and sets the overwrite granularity. Writes shuffle each
    partition's rows into a small number of sorted files. With ``gather=False``, tasks write their rows without
    that shuffle and sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        self.spark = spark
        self.location = StoragePath(spark, path)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.gather = gather
        self.column = self.partition_by[0]

    def partitions(self) -> list[str]:
        """Return the existing values of the first partition column, as they appear in directory names."""
        prefix = f"{self.column}="
        return sorted(
            name.removeprefix(prefix)
            for name in self.location.child_names()
            if name.startswith(prefix)
        )

    def read(
        self,
        schema: StructType | None = None,
        only: Collection[PartitionValue] | None = None,
    ) -> DataFrame:
        """Read the existing rows, if any. Partitions outside ``only`` are pruned before file listing."""
        partition_dirs = self._folders(only)
        if not partition_dirs:
            return empty_dataframe(self.spark, schema or StructType())
        reader = self.spark.read.option("basePath", self.location.path)
        with batched_listing(self.spark):
            if schema is None:
                df = reader.option("mergeSchema", True).parquet(*partition_dirs)
                # Spark would infer subpartition values such as 0012 as numbers.
                schema = df.withColumns(
                    {name: col(name).cast("string") for name in self.partition_by[1:]}
                ).schema
                if schema == df.schema:
                    return df
            return (
                reader.schema(schema).parquet(*partition_dirs).to(schema.toNullable())
            )

    def append(self, df: DataFrame) -> WriteMetrics:
        """Append ``df`` without modifying existing files."""
        return self._write(df, "append")

    def replace(
        self, df: DataFrame, covering: Collection[PartitionValue] = ()
    ) -> WriteMetrics:
        """Overwrite the partitions present in ``df``, and truncate any in ``covering`` that receive no rows."""
        self.finish_rewrites()
        if len(self.partition_by) > 1 and self.partitions():
            return self.rewrite(df, covering)
        return self._replace(df, covering)

    def clear(
        self, values: Collection[PartitionValue | str], schema: StructType | None = None
    ) -> None:
        """Truncate the given partitions, if they exist, by overwriting each with an empty Parquet file."""
        subpartition_columns = self.partition_by[1:]
        for partition_dir in self._folders(values):
            empty_df = empty_dataframe(
                self.spark, schema or self.spark.read.parquet(partition_dir).schema
            )
            if subpartition_columns:
                self._empty(partition_dir)
            leaf_dir = "/".join(
                [
                    partition_dir,
                    *(f"{name}={NULL_PARTITION}" for name in subpartition_columns),
                ]
            )
            empty_df.drop(*self.partition_by).write.mode("overwrite").parquet(leaf_dir)

    def rewrite(
        self, df: DataFrame, covering: Collection[PartitionValue] = ()
    ) -> WriteMetrics:
        """Like :meth:`replace`, but safe when ``df`` is derived from the partitions it overwrites.

        Spark deletes a partition before moving the new files in, so a failure in between would lose the only copy
        of the data. Rows are staged first so that :meth:`finish_rewrites` can retry the overwrite.
        """
        staging_dir = self.location / _STAGING_DIR / unique_name("rows")
        df.write.options(**_WRITE_OPTIONS).parquet(f"{staging_dir.path}/rows")
        (staging_dir / _COVERING_MARKER).write_text("\n".join(map(str, covering)))
        (staging_dir / _STAGED_MARKER).write_text()
        metrics = self._apply(staging_dir)
        (staging_dir / _STAGED_MARKER).discard()
        staging_dir.discard()
        return metrics

    def finish_rewrites(self) -> None:
        """Complete any interrupted rewrites. Call this before a read-modify-write operation."""
        for name in (self.location / _STAGING_DIR).child_names():
            staging_dir = self.location / _STAGING_DIR / name
            if (staging_dir / _STAGED_MARKER).exists() and not (
                staging_dir / _APPLIED_MARKER
            ).exists():
                self._apply(staging_dir)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> WriteMetrics:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        self.finish_rewrites()
        if not self.partitions():
            return self.append(merge_fn(self.read(updates_df.schema), updates_df))
        updates_df, [partition_values] = checkpoint_with_metrics(
            updates_df, collect_set(self.column)
        )
        if not partition_values:
            return WriteMetrics(0, frozenset())
        return self.rewrite(
            merge_fn(self.read(updates_df.schema, partition_values), updates_df),
            partition_values,
        )

    def _folders(self, values: Collection[PartitionValue | str] | None) -> list[str]:
        existing = self.partitions()
        selected = (
            existing
            if values is None
            else sorted({str(value) for value in values}.intersection(existing))
        )
        return [f"{self.location.path}/{self.column}={value}" for value in selected]

    def _apply(self, staging_dir: StoragePath) -> WriteMetrics:
        covering = (staging_dir / _COVERING_MARKER).read_text().split()
        metrics = self._replace(
            self.spark.read.parquet(f"{staging_dir.path}/rows"), covering
        )
        (staging_dir / _APPLIED_MARKER).write_text()
        return metrics

    def _replace(
        self, df: DataFrame, covering: Collection[PartitionValue | str]
    ) -> WriteMetrics:
        # An overwrite moves every partition twice, so append instead if the dataset has no partitions yet.
        mode = "overwrite" if self.partitions() else "append"
        if mode == "overwrite" and len(self.partition_by) > 1:
            # Dynamic partition overwrite would replace only the subpartitions that receive rows.
            mode = "append"
            for partition_dir in self._folders(
                collect_partition_values(df, self.column)
            ):
                self._empty(partition_dir)
        metrics = self._write(df, mode)
        self.clear(
            set(map(str, covering)) - set(map(str, metrics.partitions)), df.schema
        )
        return metrics

    def _empty(self, partition_dir: str) -> None:
        """Delete a partition's data by overwriting it with an empty partitioned table, which has no data files."""
        empty_writer = (
            self.spark.range(0)
            .withColumn("inner", col("id"))
            .write.partitionBy("inner")
        )
        empty_writer.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(partition_dir)

    def _write(self, df: DataFrame, mode: str) -> WriteMetrics:
        if (
            mode == "append"
            and len(self.partition_by) > 1
            and self.location.local_path()
        ):
            with using_settings(df.sparkSession, _COALESCE_SETTINGS):
                row_count, partition_values = append_small_files(
                    df, self.location, self.partition_by, self.sort_by
                )
            return WriteMetrics(row_count, frozenset(partition_values))
        if self.gather:
            # Rebalancing produces one file per small partition and lets Spark split large ones across tasks.
            df = df.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        observation = Observation()
        observed_df = df.observe(
            observation,
            count("*").alias("rows"),
            collect_set(self.column).alias("values"),
        )
        writer = (
            observed_df.write.mode(mode)
            .options(**_WRITE_OPTIONS)
            .partitionBy(*self.partition_by)
        )
        with using_settings(
            df.sparkSession, _COALESCE_SETTINGS if self.gather else _IN_PLACE_SETTINGS
        ):
            writer.parquet(self.location.path)
        return WriteMetrics(
            observation.get["rows"], frozenset(observation.get["values"])
        )


def make_day_partitioned_folder(raw_df: DataFrame, path: str) -> PartitionedFolder:
    """Create a date-partitioned sink for output that retains most rows of a raw file scan.

    Raw files are ordered by time, so each split spans only a few days. Large scans therefore skip the shuffle.
    """
    return PartitionedFolder(
        raw_df.sparkSession,
        path,
        [PARTITION_DATE_COLUMN],
        gather=not has_split_per_core(raw_df),
    )
