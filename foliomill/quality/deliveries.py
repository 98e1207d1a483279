"""Delivery checks between file landing and the refine run: events, triggers and processing latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from foliomill.functions.object_keys import decode_equals_signs
from foliomill.functions.times import whole_seconds_between
from foliomill.operators.as_of import join_next_event
from foliomill.operators.groups import join_lookup
from foliomill.operators.ordered import with_running_sums
from foliomill.sources.notifications import (
    event_filter_result,
    parse_records,
    get_trigger_records,
)
from foliomill.workspace import checkpoint_dataframe


def compute_daily_filter_counts(notifications_df: DataFrame) -> DataFrame:
    """Count records and bytes by day, bucket and event filter result (passed, or the rejection reason)."""
    received_date = col("received_at").cast("date").alias("received_date")
    return (
        parse_records(notifications_df)
        .groupBy(received_date, "bucket_name", event_filter_result().alias("verdict"))
        .agg(
            count("*").alias("record_count"),
            F.sum(coalesce("size_bytes", lit(0))).alias("total_bytes"),
        )
    )


def reconcile_objects(
    raw_df: DataFrame, notifications_df: DataFrame, bucket: str
) -> DataFrame:
    """Reconcile each object's landed versions against its creation events in ``bucket``.

    Both sides are aggregated to one row per object before the join.
    """
    files_df = raw_df.groupBy(col("source_key").alias("object_key")).agg(
        count_distinct("data_processamento").alias("file_versions")
    )
    events_df = (
        get_trigger_records(notifications_df)
        .filter(col("bucket_name") == bucket)
        .groupBy(
            decode_equals_signs(col("object_key")).alias("object_key"), "sequencer"
        )
        .count()
        .groupBy("object_key")
        .agg(F.sum("count").alias("deliveries"), count("*").alias("distinct_events"))
    )
    verdict = (
        when(col("file_versions") == 0, "no_file")
        .when(col("deliveries") == 0, "not_notified")
        .when(col("file_versions") != col("distinct_events"), "count_differs")
        .otherwise("matched")
    )
    return (
        files_df.join(events_df, "object_key", "full")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def compute_file_status(raw_df: DataFrame, run_log_df: DataFrame) -> DataFrame:
    """Return each file arrival with the successful run that processed it, its wait time and its failed run count."""
    arrivals_df = _get_file_arrivals(raw_df)
    return join_next_event(
        arrivals_df, "arrived_at", _find_next_successful_runs(run_log_df), "started_at"
    ).select(
        *arrivals_df.columns,
        "run_id",
        when(isnull("run_id"), "pending").otherwise("processed").alias("file_state"),
        whole_seconds_between(col("arrived_at"), col("succeeded_at")).alias(
            "wait_seconds"
        ),
        coalesce("failed_runs", lit(0)).alias("failed_runs"),
    )


def compute_backlog_at_runs(raw_df: DataFrame, run_log_df: DataFrame) -> DataFrame:
    """Return the backlog at each logged run: files that arrived since the previous start, and all pending files.

    A failed run's new rows are the ones that would be lost if progress were also committed on failure.
    """
    run_starts_df = checkpoint_dataframe(
        _find_next_successful_runs(run_log_df).select("started_at", "succeeded_at")
    )
    new_arrivals_df = (
        join_next_event(
            _get_file_arrivals(raw_df), "arrived_at", run_starts_df, "started_at"
        )
        .groupBy("started_at")
        .agg(
            count("*").alias("new_files"),
            F.sum("row_count").alias("new_rows"),
            F.min("arrived_at").alias("first"),
        )
    )
    backlog_window = Window.partitionBy("succeeded_at").orderBy("started_at")
    run_arrivals_df = join_lookup(
        run_starts_df, new_arrivals_df, ["started_at"], "left"
    ).fillna(0)
    backlog_df = run_arrivals_df.select(
        "started_at",
        "new_files",
        "new_rows",
        F.sum("new_files").over(backlog_window).alias("waiting_files"),
        F.sum("new_rows").over(backlog_window).alias("waiting_rows"),
        whole_seconds_between(
            F.min("first").over(backlog_window), col("started_at")
        ).alias("longest_wait_seconds"),
    )
    return join_lookup(
        run_log_df.select("run_id", "started_at", "run_state"),
        backlog_df,
        ["started_at"],
    )


def _get_file_arrivals(raw_df: DataFrame) -> DataFrame:
    return raw_df.groupBy("source_key", "arrived_at").agg(count("*").alias("row_count"))


def _find_next_successful_runs(run_log_df: DataFrame) -> DataFrame:
    """Find the first successful run at or after each start time and count the failures in between.

    Running sums are computed in reverse chronological order, so start times with the same next successful run share
    a success count, which serves as the join key. The failure count is the difference between two running sums.
    """
    state = col("run_state")
    run_starts_df = run_log_df.groupBy("started_at").agg(
        F.min(when(state == "SUCCEEDED", col("run_id"))).alias("run_id"),
        count_if(state.isin("FAILED", "TIMEOUT")).alias("failures"),
    )
    count_exprs = {
        "successes_ahead": isnotnull("run_id").cast("int"),
        "failures_ahead": col("failures"),
    }
    cumulative_df = with_running_sums(
        run_starts_df, [], [desc("started_at")], count_exprs
    )
    successes_df = cumulative_df.dropna(subset=["run_id"]).selectExpr(
        "successes_ahead",
        "run_id",
        "started_at AS succeeded_at",
        "failures_ahead AS failures_beyond",
    )
    failed_runs = col("failures_ahead") - coalesce("failures_beyond", lit(0))
    return join_lookup(
        cumulative_df.drop("run_id"), successes_df, ["successes_ahead"], "left"
    ).select("started_at", "run_id", "succeeded_at", failed_runs.alias("failed_runs"))
