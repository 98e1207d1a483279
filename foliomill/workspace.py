"""Shared storage for intermediate tables and for checkpoints that truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foliomill-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a folder or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/foliomill/{unique_name(prefix)}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Return the result of :func:`checkpoint_dataframe` and the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint_dataframe(
        df.observe(
            observation, *[agg.alias(str(i)) for i, agg in enumerate(aggregates)]
        )
    )
    metrics = observation.get
    return checkpointed, [metrics[str(i)] for i in range(len(aggregates))]
