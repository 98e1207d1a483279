"""A keyed table, hash-sharded so that update cost stays roughly proportional to the rows changed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from foliomill.session import get_configured_partitions
from foliomill.sinks.partitioned import PartitionedFolder, WriteMetrics

SHARDS_SETTING = "spark.foliomill.shards"
APPENDS_SETTING = "spark.foliomill.appendsBeforeCompaction"

_SHARD_COUNT_FILE = "_SHARD_COUNT"
_APPENDS_MARKER = "_APPENDS"


class ShardedFolder(PartitionedFolder):
    """A hash-partitioned dataset whose shard count is fixed by the first write.

    The count is ``shards``, falling back to ``spark.foliomill.shards`` and then ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_by: Sequence[str],
        shards: int | None = None,
    ) -> None:
        super().__init__(spark, path, ["shard"], sort_by)
        shard_count_file = self.location / _SHARD_COUNT_FILE
        self.finish_rewrites()
        if not self.partitions():
            shard_count_file.write_text(
                str(shards or get_configured_partitions(spark, SHARDS_SETTING))
            )
        self.shards = int(shard_count_file.read_text())

    def shard_of(self, *key_columns: str) -> Column:
        """Return an expression that hashes the key columns to a ``shard`` number."""
        return pmod(xxhash64(*key_columns), lit(self.shards)).cast("int")

    def absorb(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> WriteMetrics:
        """Append to a merge-on-read table, whose logical content is ``reduce_fn`` applied to :meth:`read`.

        ``reduce_fn`` must be associative and ignore duplicates. Rows are reduced and appended without modifying
        existing files. A shard is compacted only once its append count reaches
        ``spark.foliomill.appendsBeforeCompaction`` (default 16).
        """
        reduced_df = reduce_fn(df)
        metrics = self.append(reduced_df)
        # Append counts only schedule compaction, so losing them in a failure causes no data loss.
        counts_file = self.location / _APPENDS_MARKER
        append_counts = Counter(
            map(int, counts_file.read_text().split() if counts_file.exists() else ())
        ) + Counter(metrics.partitions)
        compaction_threshold = int(self.spark.conf.get(APPENDS_SETTING, "16"))
        shards_to_compact = {
            shard
            for shard, count in append_counts.items()
            if count >= compaction_threshold
        }
        if shards_to_compact:
            self.rewrite(
                reduce_fn(self.read(reduced_df.schema, shards_to_compact)),
                shards_to_compact,
            )
        counts_file.write_text(
            " ".join(
                str(shard)
                for shard in append_counts.elements()
                if shard not in shards_to_compact
            )
        )
        return metrics
