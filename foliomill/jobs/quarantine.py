"""Quarantine landed rows that fail data quality checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, split

from foliomill.quality.faults import QualityChecks
from foliomill.sinks.partitioned import PartitionedFolder, make_day_partitioned_folder
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReport:
    """Row counts and stored rejected rows for one run. A row is counted under every check it fails."""

    clean_count: int
    rejected_count: int
    fault_counts: dict[str, int]
    rejected: DataFrame


def quarantine(
    df: DataFrame, checks: QualityChecks, clean_dir: str, rejected_dir: str
) -> QuarantineReport:
    """Write valid rows to ``clean_dir`` and invalid rows, with their rejection reasons, to ``rejected_dir``.

    The date partitions in ``df`` are overwritten in both outputs, so reruns leave no duplicate or stale rows.
    """
    clean_folder = make_day_partitioned_folder(df, clean_dir)
    rejected_folder = PartitionedFolder(
        df.sparkSession, rejected_dir, [PARTITION_DATE_COLUMN]
    )
    checked_df = checks.with_reasons(df)
    clean_metrics = clean_folder.replace(
        checked_df.filter(col("reasons") == "").drop("reasons")
    )
    rejected_metrics = rejected_folder.replace(
        checked_df.filter(col("reasons") != ""), covering=clean_metrics.partitions
    )
    clean_folder.clear(rejected_metrics.partitions - clean_metrics.partitions)

    rejected_df = rejected_folder.read(checked_df.schema, rejected_metrics.partitions)
    observed_counts = dict(
        rejected_df.select(explode(split("reasons", ",")).alias("fault"))
        .groupBy("fault")
        .count()
        .collect()
    )
    failure_counts = {
        check_name: observed_counts.get(check_name, 0) for check_name in checks.faults
    }
    logger.info(
        "%d clean rows, %d rejected: %s",
        clean_metrics.rows,
        rejected_metrics.rows,
        failure_counts,
    )
    return QuarantineReport(
        clean_metrics.rows, rejected_metrics.rows, failure_counts, rejected_df
    )
