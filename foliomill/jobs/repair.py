"""Reconcile a daily refined table with its raw zone."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foliomill.jobs.refining import rebuild_days, within_days
from foliomill.operators.refine import PARTITION_DATE
from foliomill.quality.audit import OK, ORPHAN, audit_days
from foliomill.sinks.refined import RefinedTable
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairReport:
    """The date partitions that :func:`repair` rebuilt, and those it cleared because they have no raw rows."""

    rebuilt: list[date]
    removed: list[date]


def repair(
    raw_df: DataFrame,
    table: RefinedTable,
    start_date: date | None = None,
    end_date: date | None = None,
) -> RepairReport:
    """Audit a date range (default: all dates) and overwrite only the partitions that fail, if any.

    If raw files have a shorter retention period than refined rows, start the range after the expired dates.
    """
    raw_df = within_days(raw_df, start_date, end_date)
    audit_df = audit_days(raw_df, table.stored(table.days(start_date, end_date)))
    failures_by_day = dict(
        audit_df.filter(col("verdict") != OK)
        .select(PARTITION_DATE, "verdict")
        .collect()
    )
    orphaned_days = sorted(
        day for day, status in failures_by_day.items() if status == ORPHAN
    )
    report = RepairReport(sorted(failures_by_day.keys() - orphaned_days), orphaned_days)
    if failures_by_day:
        rebuild_days(
            raw_df.filter(col(PARTITION_DATE_COLUMN).isin(report.rebuilt)),
            table,
            failures_by_day.keys(),
        )
    logger.info(
        "%s: rebuilt %d days and removed %d",
        table.name,
        len(report.rebuilt),
        len(report.removed),
    )
    return report
