"""Tests for the jobs that write and maintain the refined table, including reruns and repairs."""

from __future__ import annotations

import pytest
from foliomill.jobs.repair import RepairReport, repair
from foliomill.jobs.runs import refine_notified_runs
from foliomill.operators.refine import refine_days, drop_bookkeeping_columns
from foliomill.quality.audit import audit_days
from tests.building import (
    at,
    list_data_files,
    make_date,
    member,
    make_notification,
    notifications,
    make_portfolio_df,
    make_event_record,
)
from tests.comparing import assert_rows_equal, assert_results_equal

COUNT_COLUMNS = ["partition_date", "cod", "quantidade_registros"]


def test_replayed_notifications_do_not_duplicate_rows(spark, table):
    raw_df = make_portfolio_df(
        spark,
        [
            member("announced"),
            member("unannounced", index="IY"),
            member("pending", on=4),
        ],
    )
    notifications_df = notifications(
        spark,
        [
            make_notification(notification_id, make_event_record("data/a.parquet"))
            for notification_id in (8, 7)
        ],
    )
    for _ in range(2):
        refine_notified_runs(raw_df, notifications_df, table)
    assert_rows_equal(
        table.read().select("notification_id", "cod"),
        [(7, "announced"), (7, "unannounced")],
    )


def test_audit_reports_daily_mismatches_and_repair_rewrites_only_affected_partitions(
    spark, tmp_path, table
):
    valid_rows = [member("A", on=1), member(None, "n/d", on=1)]
    raw_df = make_portfolio_df(
        spark, [*valid_rows, *(member("A", on=day) for day in (2, 3, 4, 6))]
    )
    mismatched_rows = [
        member("A", "9", on=2),
        *[member("A", on=3)] * 2,
        member("A", on=5),
        member("A", on=6, asset="OTHER"),
    ]
    table.append(refine_days(make_portfolio_df(spark, valid_rows + mismatched_rows)))
    assert_rows_equal(
        audit_days(raw_df, table.read()),
        [
            (make_date(1), 2, 2, 0, 0, 0, 0, "ok"),
            (make_date(2), 1, 1, 0, 0, 0, 1, "stale"),
            (make_date(3), 1, 2, 0, 0, 1, 0, "doubled"),
            (make_date(4), 1, 0, 1, 0, 0, 0, "missing"),
            (make_date(5), 0, 1, 0, 1, 0, 0, "orphan"),
            (make_date(6), 1, 1, 1, 1, 0, 0, "stale"),
        ],
    )
    valid_partition_files = list_data_files(
        tmp_path / "refined" / f"partition_date={make_date(1)}"
    )
    assert repair(raw_df, table) == RepairReport(
        [make_date(2), make_date(3), make_date(4), make_date(6)], [make_date(5)]
    )
    assert_results_equal(drop_bookkeeping_columns(table.read()), refine_days(raw_df))
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 5
    files_after_repair = list_data_files(tmp_path)
    assert repair(raw_df, table) == RepairReport(
        [], []
    ) and valid_partition_files <= files_after_repair == list_data_files(tmp_path)
