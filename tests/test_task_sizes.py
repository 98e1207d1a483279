"""Tests that larger inputs increase the task count rather than the task size, without changing results."""

from __future__ import annotations

import re

import pytest

from foliomill.jobs.runs import refine_by_run
from foliomill.learning.abnormal_files import (
    SIGNALS,
    _build_profiles,
    compute_file_signals,
)
from foliomill.operators import groups, skew
from foliomill.plans import get_queries_by_name
from foliomill.sources.tables import read_table
from tests.building import at, member, make_portfolio_df, make_run_log_df
from tests.comparing import assert_rows_equal, assert_results_equal, plan_of

# Must exceed the session's shuffle partition count.
TASKS = 12


@pytest.fixture
def raw(spark, hostile_dir):
    return read_table(spark, hostile_dir, "raw_portfolio")


def assert_enough_shuffle_partitions(
    monkeypatch, raw_df, build_result, shuffle_key="index_code", get_plan=plan_of
):
    """Treat ``raw_df`` as a large table and assert that every shuffle on ``shuffle_key`` has at least ``TASKS`` partitions."""
    expected = build_result().toArrow()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", raw_df.count() // TASKS)
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    actual_df = build_result()
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({shuffle_key}, [^)]*?(\d+)\)", get_plan(actual_df)
    )
    assert partition_counts and min(map(int, partition_counts)) >= TASKS
    assert expected.num_rows
    assert_results_equal(actual_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "membership_changes",
        "membership_spells",
        "portfolio_turnover",
        "class_transitions",
        "weight_trend",
        "capped_weights",
        "index_concentration",
        "holdings_market_value",
        "segment_return_attribution",
        "index_levels",
        "segment_weights",
        "check_weight_totals",
    ],
)
def test_per_index_queries_scale_shuffle_partitions_with_row_count(
    spark, monkeypatch, hostile_dir, raw, name
):
    assert_enough_shuffle_partitions(
        monkeypatch, raw, lambda: get_queries_by_name()[name](spark, hostile_dir)
    )


def test_file_signals_scale_shuffle_partitions_with_row_count(monkeypatch, raw):
    assert_enough_shuffle_partitions(
        monkeypatch, raw, lambda: compute_file_signals(raw)
    )


def test_global_profile_merges_one_sketch_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    signal_exprs = [f"double(id) AS {signal.name}" for signal in SIGNALS]
    signals_df = spark.range(1, 10, numPartitions=3 * num_cores).selectExpr(
        "if(id < 4, 'A', 'B') AS index_code", *signal_exprs
    )
    profiles_df = _build_profiles(signals_df)
    assert (
        f"Coalesce {num_cores}\n"
        in plan_of(profiles_df).partition("Exchange SinglePartition")[2]
    )
    medians_df = profiles_df.selectExpr(
        "index_code", "files_seen", "turnover_quartiles[1]"
    )
    assert_rows_equal(medians_df, [("A", 3, 2.0), ("B", 6, 6.0), (None, 9, 5.0)])
    assert _build_profiles(signals_df.filter("turnover < 0")).isEmpty()


def test_small_runs_scale_shuffle_partitions_and_skewed_run_is_preaggregated(
    spark, monkeypatch
):
    small_run_rows = [
        member(code, hour=hour) for code in ("A", "B", None) for hour in range(20)
    ]
    raw_df = make_portfolio_df(spark, small_run_rows + [member("A")] * 60)
    runs_df = make_run_log_df(
        spark, [(hour, at(3, hour, microsecond=7), "SUCCEEDED") for hour in range(19)]
    )

    def refine_runs():
        refined_df = refine_by_run(raw_df, runs_df, "run_id", "started_at")
        return refined_df.withColumns(
            {
                name: refined_df[name].cast("string")
                for name in ("weight_exact", "quantity_exact")
            }
        )

    # Ignore the plan below the broadcast exchange, where the run log is shuffled on the same column.
    assert_enough_shuffle_partitions(
        monkeypatch,
        raw_df,
        refine_runs,
        "started_at",
        lambda df: plan_of(df).split("BroadcastEx")[0],
    )

    expected_df = refine_runs()
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    actual_df = refine_runs()
    assert "Union" in plan_of(actual_df)
    assert_results_equal(actual_df, expected_df)
