"""Test report queries against small, hand-calculated examples covering ties, nulls and boundary values."""

from __future__ import annotations

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from foliomill.plans import get_queries_by_name
from foliomill.sources.tables import DECLARED_SCHEMAS
from tests.building import (
    make_arrow_table,
    at,
    make_price_bar,
    make_date,
    member,
    make_notification,
    make_event_record,
)
from tests.comparing import assert_rows_equal
from tests.hostile import POSITIONS_SCHEMA, TYPED_SCHEMA

FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)
SCHEMAS = {
    **DECLARED_SCHEMAS,
    "raw_positions": POSITIONS_SCHEMA,
    "raw_portfolio_typed": TYPED_SCHEMA,
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs a named query on them."""

    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[table_name], rows),
                tmp_path / f"{table_name}.parquet",
            )
        return get_queries_by_name()[query_name](spark, str(tmp_path))

    return run_query


def test_daily_returns(ask):
    bars = [
        make_price_bar("A", 8.0, on=1),
        make_price_bar("A", 10.0, on=1),
        make_price_bar("A", 99.0, on=1, hour=9),
        make_price_bar("A", 0.0, on=2),
    ]
    bars += [
        make_price_bar("A", 15.0, on=9),
        make_price_bar("A", math.nan, on=9, hour=23),
        make_price_bar(None, 5.0),
    ]
    expected = [
        ("A", make_date(1), 10.0, None, None),
        ("A", make_date(9), 15.0, make_date(1), 0.5),
    ]
    assert_rows_equal(ask("daily_returns", raw_quotes=bars), expected)


def test_monthly_price_bars(ask):
    bars = [
        make_price_bar("A", 7.0, on=0, voltot=-5.0),
        make_price_bar("A", 10.0, on=1, prcabert=9.0, prcmin=8.0),
    ]
    bars += [
        make_price_bar("A", 20.0, on=2, prcmax=25.0, voltot=300.0),
        make_price_bar("A", 19.0, on=2),
        make_price_bar("A", 50.0, prcmin=None),
    ]
    assert_rows_equal(
        ask("monthly_price_bars", raw_quotes=bars),
        [
            ("A", FEBRUARY, 7.0, 7.0, 7.0, 7.0, 1, 0.0, None),
            ("A", MARCH, 9.0, 25.0, 8.0, 20.0, 2, 400.0, 17.5),
        ],
    )


def test_rolling_volatility(ask):
    bars = [
        make_price_bar(ticker, 1.0 + i % 2, on=2 * i)
        for ticker, num_days in (("A", 21), ("B", 20))
        for i in range(num_days)
    ]
    expected_volatility = math.log(2) * math.sqrt(20 / 19 * 252)
    assert_rows_equal(
        ask("rolling_volatility", raw_quotes=bars),
        [("A", make_date(40), expected_volatility, 1.5)],
    )


def test_holdings_market_value_and_price_coverage(ask):
    holdings = [
        member("A", "5", theoricalqty="10"),
        member("A", "6", theoricalqty="1.500"),
        member("early", hour=8),
    ]
    holdings += [member("B", "3", theoricalqty=None), member("C", "2"), member(None)]
    tables = {
        "raw_portfolio": holdings,
        "raw_quotes": [
            make_price_bar("A", 2.0),
            make_price_bar("B", 1.0, on=1),
            make_price_bar("C", 9.0, on=4),
        ],
    }
    assert_rows_equal(
        ask("holdings_market_value", **tables).drop("index_code", "data_particao"),
        [
            ("A", 1500.0, 2.0, make_date(3), 3000.0, 75.0),
            ("B", 1000.0, 1.0, make_date(1), 1000.0, 25.0),
            ("C", 1000.0, None, None, None, None),
        ],
    )
    assert_rows_equal(
        ask("price_coverage"), [("IX", make_date(3), 1, 1, 1, 6.0, 3.0, 2.0, 2)]
    )


def test_segment_return_attribution(ask):
    holdings = [
        member("A", "3"),
        member("A", "1", segment="Zinc"),
        member("B", "1", segment=None),
    ]
    holdings += [member("no next close", "50"), member("weightless", "0")]
    bars = [
        make_price_bar(ticker, 10.0)
        for ticker in ("A", "B", "no next close", "weightless")
    ]
    bars += [
        make_price_bar("A", 12.0, on=6),
        make_price_bar("B", 5.0, on=6),
        make_price_bar("weightless", 20.0, on=6),
    ]
    assert_rows_equal(
        ask("segment_return_attribution", raw_portfolio=holdings, raw_quotes=bars),
        [("IX", MARCH, "Banks", 1, 0.75 * 0.2), ("IX", MARCH, "N/A", 1, 0.25 * -0.5)],
    )


def test_fund_market_value(ask):
    fund_holdings = [
        ("A", "F", "2,5E6"),
        ("A", "F", "1"),
        ("B", "F", "1.000,5 un"),
        ("C", "F", "7"),
        ("A", None, "9"),
    ]
    positions = [
        (*row, at(3), make_date(3)) for row in [*fund_holdings, ("A", "G", "5e-1 each")]
    ]
    positions += [("B", "G", "9", at(3, 8), make_date(3))]
    assert_rows_equal(
        ask(
            "fund_market_value",
            raw_positions=positions,
            raw_quotes=[make_price_bar("A", 2.0), make_price_bar("B", 10.0, on=1)],
        ),
        [("F", make_date(3), 3, 2, 5_010_005.0), ("G", make_date(3), 1, 1, 1.0)],
    )


def test_top_assets_per_day(ask):
    rows = [member(ticker, "2") for ticker in "aBCDEFGHIJ"] + [
        member("Z", "2"),
        member("Z", "0,5", asset="RENAMED"),
    ]
    rows += [member(None, "99"), member("unreadable", "n/d", on=4)]
    tied_rows = [
        (make_date(3), rank, ticker, 2.0, 1)
        for rank, ticker in enumerate("BCDEFGHIJ", 2)
    ]
    assert_rows_equal(
        ask("top_assets_per_day", raw_portfolio=rows),
        [(make_date(3), 1, "Z", 2.5, 2), *tied_rows],
    )


def test_class_distribution(ask):
    rows = [
        member("A", "1"),
        member("A", "1"),
        member("A", "n/d", on=4),
        member(None, "n/d", on=4),
        member("B", "1,5"),
    ]
    metrics_by_class = {
        "Médio": (2, 2, 3, 3.5, 0.5),
        "Baixo": (2, 1, 2, None, 0.5),
        "ALL": (4, 2, 5, 3.5, 1.0),
    }
    expected = [
        (MARCH, weight_class, size_class, *metrics_by_class[weight_class])
        for weight_class in metrics_by_class
        for size_class in ("Milhares", "ALL")
    ]
    assert_rows_equal(ask("class_distribution", raw_portfolio=rows), expected)


def test_share_class_mix(ask):
    weights = {
        " on  NM": "1",
        "ON": "2",
        "PN N1": "n/d",
        "UNT": "4",
        "ONX": "8",
        "": "16",
        None: "32",
    }
    rows = [
        member("A", weight, type=share_type) for share_type, weight in weights.items()
    ]
    assert_rows_equal(
        ask("share_class_mix", raw_portfolio=rows),
        [(make_date(3), 3.0, 0.0, 4.0, 56.0)],
    )


def test_class_transitions_and_portfolio_turnover(ask):
    weights_by_day = {
        0: {"A": "1", "B": "n/d", "C": "2", "left": "4"},
        1: {None: "9"},
        5: {"A": "1,5", "B": "1", "C": "2,5"},
    }
    weights_by_day[6] = {"entered": "3"}
    rows = [
        member(ticker, weight, on=day)
        for day in weights_by_day
        for ticker, weight in weights_by_day[day].items()
    ]
    assert_rows_equal(
        ask("class_transitions", raw_portfolio=rows),
        [
            (MARCH, "Baixo", "Médio", 1, 0.5),
            (MARCH, "Baixo", "Baixo", 1, 0.5),
            (MARCH, "Médio", "Alto", 1, 1.0),
        ],
    )
    assert_rows_equal(ask("portfolio_turnover"), [("IX", MARCH, 2, 3.0 + 4.0, 4.0)])


def test_weight_trend(ask):
    rows = [
        member("A", weight, on=day)
        for day, weight in {1: "2", 30: "4", 31: "n/d", 32: "9"}.items()
    ]
    assert_rows_equal(
        ask("weight_trend", raw_portfolio=rows).drop("index_code", "cod"),
        [
            (make_date(1), 2.0, None, None, 2.0),
            (make_date(30), 4.0, 29, 2.0, 3.0),
            (make_date(31), None, 1, None, 4.0),
            (make_date(32), 9.0, 1, None, 6.5),
        ],
    )


def test_segment_weights(ask):
    rows = [
        member("tied", "2", segment="Zinc"),
        member("tied", hour=8),
        member("B", "3"),
        member("B", "1"),
    ]
    rows += [member("blank", "n/d", segment="  ")]
    expected = [
        ("IX", make_date(3), "Banks", 2, 5.0),
        ("IX", make_date(3), "N/A", 1, None),
    ]
    assert_rows_equal(ask("segment_weights", raw_portfolio=rows), expected)


def test_index_concentration(ask):
    weights = {
        "b": "3",
        "Z": "3",
        "C": "1",
        "D": "1",
        "E": "1",
        "F": None,
        "G": "0",
        "H": "-2",
        None: "50",
    }
    rows = [member(ticker, weight) for ticker, weight in weights.items()]
    assert_rows_equal(
        ask("index_concentration", raw_portfolio=rows),
        [("IX", make_date(3), 6, "Z", 0.3, 0.9, 0.22, 1 / 0.22)],
    )


def test_refetch_differences(ask):
    weights_by_hour = {
        8: {"same": "n/d", "up": "1", "gone": "2"},
        9: {"same": "", "up": "3", "new": "n/d", None: "1"},
    }
    rows = [
        member(ticker, weight, hour=hour)
        for hour in (9, 8)
        for ticker, weight in weights_by_hour[hour].items()
    ]
    assert_rows_equal(
        ask("refetch_differences", raw_portfolio=rows).drop(
            "index_code", "data_particao"
        ),
        [
            (at(3), "up", "reweighted", 1.0, 3.0),
            (at(3), "gone", "removed", 2.0, None),
            (at(3), "new", "added", None, None),
        ],
    )


def test_reconcile_notifications(ask):
    files = [("a=1", 9), ("twice", 8), ("twice", 9), ("silent", 9)]
    rows = [
        member("A", hour=hour, source_key=f"data/{name}.parquet")
        for name, hour in files
    ]
    events = [("a%3D1", "01"), ("a=1", "01"), ("twice", None), ("stray", "01")]
    records = [
        make_event_record(f"data/{name}.parquet", sequencer, bucket="example-raw-zone")
        for name, sequencer in events
    ]
    notifications = [
        make_notification(
            1, *records, make_event_record("data/silent.parquet", bucket="another")
        )
    ]
    assert_rows_equal(
        ask(
            "reconcile_notifications",
            raw_portfolio=rows,
            object_notifications=notifications,
        ),
        [
            ("data/a=1.parquet", 1, 2, 1, "matched"),
            ("data/twice.parquet", 2, 1, 1, "count_differs"),
            ("data/silent.parquet", 1, 0, 0, "not_notified"),
            ("data/stray.parquet", 0, 1, 1, "no_file"),
        ],
    )


def test_filter_object_events(ask):
    valid_record = make_event_record("data/a.parquet", size=5)
    rejected_records = [
        make_event_record("x", bucket=None),
        make_event_record("x", event="Other"),
        make_event_record("Data/a"),
        make_event_record("data/a.PARQUET", size=2),
    ]
    notifications = [
        make_notification(1, valid_record, *rejected_records),
        make_notification(2, valid_record),
        make_notification(3, body=None),
    ]
    assert_rows_equal(
        ask("filter_object_events", object_notifications=notifications).drop(
            "received_date"
        ),
        [
            ("raw", "passed", 2, 10),
            (None, "incomplete", 1, 0),
            ("raw", "other_event", 1, 0),
            ("raw", "other_prefix", 1, 0),
            ("raw", "other_suffix", 1, 2),
        ],
    )


def test_parse_quality_by_day_and_degraded_summary(ask):
    raw_values = [(None, None), ("", "-"), ("2,5%", " 1e3 "), ("2,5%", "")]
    rows = [
        member(None, weight, theoricalqty=quantity) for weight, quantity in raw_values
    ]
    rows += [member("B", "n/d", on=4)]
    expected = [
        (make_date(3), 4, 1, 1, 1, 2, 6.0, 5.0),
        (make_date(4), 1, 0, 1, 0, 0, 0.0, 0.0),
    ]
    assert_rows_equal(ask("parse_quality_by_day", raw_portfolio=rows), expected)
    fallback_values = (1.0, 1.0, 1, 1.0, 1.0, 1000.0, 1000.0, "N/A")
    assert_rows_equal(
        ask("degraded_summary"),
        [(row["cod"], "ACME", "ON", *fallback_values) for row in rows],
    )


def test_text_rules_on_numbers(ask):
    numeric_values = [(0.0004, 1234.0), (0.001, 0.0), (None, None)]
    rows = [
        member("A", weight, theoricalqty=quantity)
        for weight, quantity in numeric_values
    ]
    expected = [(make_date(3), 3, 1, 1, 1.0014, 1.001, 2234.0, 13_340.0)]
    assert_rows_equal(ask("text_rules_on_numbers", raw_portfolio_typed=rows), expected)


def test_scan_raw_zone(ask):
    rows = [
        member("A"),
        member("A"),
        member("", hour=10),
        member(None, index="IY", arrived_at=at(8)),
    ]
    assert_rows_equal(
        ask("scan_raw_zone", raw_portfolio=rows),
        [(make_date(3), 4, 2, 3, 2, 2, at(3), at(8))],
    )
