"""Replay historical refine runs, each processing the raw files that arrived since the previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foliomill.functions.times import to_instant
from foliomill.operators.as_of import join_next_event
from foliomill.operators.refine import build_segment_dictionary, refine
from foliomill.operators.skew import GroupOperations, split_hot_keys
from foliomill.sinks.partitioned import WriteMetrics
from foliomill.sinks.refined import RefinedTable
from foliomill.sources.notifications import get_dispatch_decisions


def refine_logged_runs(
    raw_df: DataFrame, run_log_df: DataFrame, table: RefinedTable
) -> WriteMetrics:
    """Replay the log's successful runs into ``table``. A failed run's files go to the next successful run."""
    runs_df = run_log_df.filter(col("run_state") == "SUCCEEDED")
    return table.append_once(refine_by_run(raw_df, runs_df, "run_id", "started_at"))


def refine_notified_runs(
    raw_df: DataFrame, notifications_df: DataFrame, table: RefinedTable
) -> WriteMetrics:
    """Replay the runs triggered by storage notifications into ``table``."""
    runs_df = get_dispatch_decisions(notifications_df).filter(
        col("outcome") == "started"
    )
    return table.append_once(
        refine_by_run(raw_df, runs_df, "notification_id", "received_at")
    )


def refine_by_run(
    raw_df: DataFrame, runs_df: DataFrame, run_id_col: str, started_at_col: str
) -> DataFrame:
    """Refine each raw row in the first run that starts at or after its arrival, breaking ties by lowest run ID.

    A small run has nearly as many assets as rows, so its rows are shuffled unaggregated into tasks of bounded size.
    Only large runs are pre-aggregated before the shuffle. Rows that arrived after the last run started are excluded.
    """
    timeline_df = runs_df.groupBy(started_at_col).agg(
        F.min(run_id_col).alias(run_id_col)
    )
    assigned_df = join_next_event(
        raw_df, "arrived_at", timeline_df, started_at_col
    ).dropna(subset=[started_at_col])
    segments = build_segment_dictionary(raw_df)

    def refine_subset(df: DataFrame, _: GroupOperations) -> DataFrame:
        return refine(
            df,
            col(started_at_col),
            carry=[run_id_col],
            foldable=True,
            segments=segments,
        )

    return split_hot_keys(
        assigned_df.withColumn(started_at_col, to_instant(col(started_at_col))),
        started_at_col,
        [],
        refine_subset,
    )
