"""Tests for portfolio and price analytics on inputs small enough to verify by hand."""

from __future__ import annotations

import pytest

from foliomill.analytics import composition, links, membership, prices, valuation
from foliomill.jobs.security_history import SecurityHistory
from foliomill.quality.deliveries import compute_backlog_at_runs, compute_file_status
from foliomill.quality.files import find_landing_gaps, weight_totals
from tests.building import (
    at,
    make_price_bar,
    list_data_files,
    make_date,
    member,
    make_portfolio_df,
    make_quotes_df,
    make_run_log_df,
)
from tests.comparing import assert_rows_equal


def make_bars_from_closes(cod, *closes):
    return [make_price_bar(cod, close, on=day) for day, close in enumerate(closes, 1)]


@pytest.mark.parametrize(
    ("weights", "capped"),
    [
        ([60, 15, 10, 5, 5, 5], [20, 20, 20, 40 / 3, 40 / 3, 40 / 3]),
        ([10**18, 1, 1, 1, 1, 1], [20, 16, 16, 16, 16, 16]),
        ([1, 1, 1, 1, 1, 1, 1, 1], [12.5] * 8),
        ([90, 10], [50, 50]),
    ],
)
def test_cap_weights_redistributes_excess_weight(spark, weights, capped):
    raw_df = make_portfolio_df(
        spark,
        [member(str(cod), str(weight)) for cod, weight in enumerate([*weights, 0, -5])],
    )
    expected = [(str(cod), float(weight)) for cod, weight in enumerate(capped)]
    assert_rows_equal(
        composition.cap_weights(raw_df).select("cod", "capped_weight"), expected
    )


def test_membership_periods_and_changes_ignore_portfolios_without_codes(spark):
    codes_by_file = {
        (1, 9): ["A", "B"],
        (2, 8): ["replaced"],
        (2, 9): [None],
        (5, 9): ["A"],
        (6, 9): ["A", "B"],
    }
    raw_df = make_portfolio_df(
        spark,
        [
            member(cod, on=day, hour=hour)
            for (day, hour), codes in codes_by_file.items()
            for cod in codes
        ],
    )
    assert_rows_equal(
        membership.compute_membership_periods(raw_df).drop("index_code", "mean_weight"),
        [
            ("A", make_date(1), make_date(6), 3, True),
            ("B", make_date(1), make_date(1), 1, False),
            ("B", make_date(6), make_date(6), 1, True),
        ],
    )
    changes_df = membership.find_entries_and_exits(raw_df).drop("index_code", "weight")
    assert_rows_equal(
        changes_df,
        [
            (make_date(5), "B", "exited", make_date(1)),
            (make_date(6), "B", "entered", make_date(5)),
        ],
    )


def test_weight_total_tolerance_is_inclusive(spark):
    counts = {"under": 998, "lowest": 999, "highest": 1001, "over": 1002}
    raw_df = make_portfolio_df(
        spark,
        [
            member("A", "0,1", index=index)
            for index, count in counts.items()
            for _ in range(count)
        ],
    )
    assert_rows_equal(
        weight_totals(raw_df).select("index_code", "verdict"),
        zip(counts, ["under", "ok", "ok", "over"]),
    )


def test_landing_gaps_ignore_days_missing_from_all_indexes(spark):
    days_by_index = {"ALL": (1, 2, 5, 6, 7), "GAPPY": (1, 6)}
    raw_df = make_portfolio_df(
        spark,
        [
            member("A", on=day, index=index)
            for index in days_by_index
            for day in days_by_index[index]
        ],
    )
    assert_rows_equal(
        find_landing_gaps(raw_df), [("GAPPY", make_date(2), make_date(5), 2)]
    )


def test_issuer_resolution_links_codes_transitively_by_name_and_ignores_blanks(spark):
    code_name_pairs = [
        ("C", "old"),
        ("B", "old"),
        ("B", "new"),
        ("A", "new"),
        ("A", " "),
        ("D", " "),
        (" ", "old"),
    ]
    issuers_df = links.resolve_issuers(
        make_portfolio_df(
            spark, [member(cod, asset=name) for cod, name in code_name_pairs]
        )
    )
    assert_rows_equal(
        issuers_df,
        [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 0)],
    )


def test_history_loaded_in_overlapping_batches_closes_and_reopens_versions(
    spark, tmp_path
):
    names = {1: "OLD", 2: "OLD", 5: "OLD", 6: "NEW", 9: "OLD"}
    history = SecurityHistory(spark, str(tmp_path))
    for batch in ([1], [2, 5, 6], [2, 5, 6], [6, 9]):
        history.merge(
            make_portfolio_df(
                spark, [member("A", on=day, asset=names[day]) for day in batch]
            )
        )
    assert_rows_equal(
        history.read().drop("cod", "type"),
        [
            (make_date(1), make_date(6), "OLD", 1, 3),
            (make_date(6), make_date(9), "NEW", 2, 1),
            (make_date(9), None, "OLD", 3, 1),
        ],
    )


def test_late_arriving_data_splits_and_merges_versions_without_rewriting_files(
    spark, tmp_path
):
    history = SecurityHistory(spark, str(tmp_path))
    names = {
        "splits": {1: "OLD", 3: "NEW"},
        "joins": {1: "ONE", 2: "TYPO", 3: "ONE"},
        "rests": {1: "SAME"},
    }
    history.merge(
        make_portfolio_df(
            spark,
            [
                member(cod, on=day, asset=names[cod][day])
                for cod in names
                for day in names[cod]
            ],
        )
    )
    files_before = list_data_files(tmp_path / "versions")
    late_df = make_portfolio_df(
        spark, [member("splits", on=2, asset="MID"), member("joins", on=2, asset="ONE")]
    )
    assert history.merge(late_df).rows > 0 and history.merge(late_df).rows == 0
    assert files_before < list_data_files(tmp_path / "versions")
    assert_rows_equal(
        history.read().drop("type"),
        [
            ("splits", make_date(1), make_date(2), "OLD", 1, 1),
            ("splits", make_date(2), make_date(3), "MID", 2, 1),
            ("splits", make_date(3), None, "NEW", 3, 1),
            ("joins", make_date(1), None, "ONE", 1, 3),
            ("rests", make_date(1), None, "SAME", 1, 1),
        ],
    )


def test_max_drawdown_uses_first_peak_and_first_trough(spark):
    bars = (
        make_bars_from_closes("dips", 10.0, 10.0, 5.0, 10.0, 5.0)
        + make_bars_from_closes("sinks", 4.0, 3.0)
        + make_bars_from_closes("rises", 1.0, 2.0)
    )
    assert_rows_equal(
        prices.compute_max_drawdowns(make_quotes_df(spark, bars)),
        [
            ("dips", 0.5, make_date(1), make_date(3), make_date(4)),
            ("sinks", 0.25, make_date(1), make_date(2), None),
            ("rises", 0.0, None, None, None),
        ],
    )


def test_constant_series_has_null_correlation(spark):
    bars = make_bars_from_closes("moves", *[10.0, 20.0] * 11) + make_bars_from_closes(
        "flat", *[5.0] * 22
    )
    assert_rows_equal(
        prices.compute_market_betas(make_quotes_df(spark, bars)),
        [("moves", 21, 2.0, 1.0), ("flat", 21, 0.0, None)],
    )


def test_traded_value_rounds_half_up(spark):
    bars = [
        make_price_bar("A", 1.005, voltot=100.0),
        make_price_bar("B", 3.03, voltot=100.0),
    ]
    ranking_df = prices.compute_monthly_liquidity(make_quotes_df(spark, bars)).drop(
        "month_start", "trading_days"
    )
    assert_rows_equal(ranking_df, [("B", 303.0, 1, 0.75), ("A", 101.0, 2, 1.0)])


def test_chained_levels_use_only_members_priced_on_both_days(spark):
    weights = {"A": "75", "B": "25", "unquoted": "50"}
    raw_df = make_portfolio_df(
        spark,
        [
            member(cod, weight, on=day)
            for cod, weight in weights.items()
            for day in (1, 2, 3)
        ],
    )
    quotes_df = make_quotes_df(
        spark,
        make_bars_from_closes("A", 10.0, 12.0, 6.0)
        + make_bars_from_closes("B", 10.0, 8.0),
    )
    levels_df = valuation.compute_chained_levels(raw_df, quotes_df).drop("index_code")
    assert_rows_equal(
        levels_df,
        [
            (make_date(1), 2, 1.1, 1100.0),
            (make_date(2), 1, 0.5, 550.0),
            (make_date(3), 0, 1.0, 550.0),
        ],
    )


def test_files_remain_in_backlog_after_failed_runs(spark):
    raw_df = make_portfolio_df(
        spark,
        [
            member("A", hour=8),
            member("A", hour=10),
            member("B", hour=10),
            member("A", hour=12),
        ],
    )
    runs_df = make_run_log_df(
        spark,
        [
            (1, at(3, 9), "FAILED"),
            (2, at(3, 11), "SUCCEEDED"),
            (3, at(3, 12), "TIMEOUT"),
        ],
    )
    status_df = compute_file_status(raw_df, runs_df).select(
        "run_id", "wait_seconds", "failed_runs"
    )
    assert_rows_equal(status_df, [(2, 10800, 1), (2, 3600, 0), (None, None, 1)])
    backlog_df = compute_backlog_at_runs(raw_df, runs_df).select(
        "run_id", "new_rows", "waiting_rows", "longest_wait_seconds"
    )
    assert_rows_equal(backlog_df, [(1, 1, 1, 3600), (2, 2, 3, 10800), (3, 1, 1, 0)])
