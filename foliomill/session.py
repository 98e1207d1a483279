"""SparkSession configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Jobs block on observed metrics, which arrive as a listener event. A queue full of task events would drop it.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "500000",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("foliomill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_configured_partitions(spark: SparkSession, config_key: str) -> int:
    """Return the partition count set by ``config_key``, defaulting to ``spark.sql.shuffle.partitions``."""
    return int(
        spark.conf.get(config_key, spark.conf.get("spark.sql.shuffle.partitions"))
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core. Spark's default is one per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return using_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)},
    )
