"""Run streaming queries over the currently available data."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from foliomill.session import get_configured_partitions, using_settings

STATE_PARTITIONS_SETTING = "spark.foliomill.statePartitions"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    mode: str = "append",
) -> None:
    """Call ``handler(batch, batch_id)`` for each micro-batch not yet committed to ``checkpoint_dir``, then stop.

    A batch is committed only after ``handler`` returns. Failed batches are replayed on restart, so
    ``handler`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def use_state_partitions(
    spark: SparkSession, count: int | None = None
) -> AbstractContextManager[None]:
    """Set the number of state partitions for new streams in this context. Their checkpoints retain this number.

    Defaults to ``spark.foliomill.statePartitions``, falling back to the session's shuffle partition count.
    """
    return using_settings(
        spark,
        {
            _SHUFFLE_PARTITIONS_SETTING: str(
                count or get_configured_partitions(spark, STATE_PARTITIONS_SETTING)
            )
        },
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for new streams in this context, unless the session configures another provider."""
    return using_settings(
        spark,
        {_STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)},
    )
