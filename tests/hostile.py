"""Generators for small synthetic test tables with many edge cases, duplicates and ties."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from foliomill.plans.refining_sql import TYPED_BY_DAY
from foliomill.sources import tables
from tests.building import make_arrow_table, make_event_record
from tests.comparing import connect_duckdb

AUDIT_COLUMNS_DDL = "data_processamento timestamp_ntz, data_particao date"
TYPED_SCHEMA = f"cod string, asset string, type string, part double, theoricalqty double, lote int, {AUDIT_COLUMNS_DDL}"
CARTEIRA_SCHEMA = f"acao string, tipo string, segmento string, qtd_teorica string, peso_pct string, {AUDIT_COLUMNS_DDL}"
POSITIONS_SCHEMA = f"papel string, fundo string, qtd_part string, {AUDIT_COLUMNS_DDL}"

DAYS = [date(2024, 12, 27) + timedelta(days=4 * step) for step in range(28)]
CODES = [
    "DUVRA3",
    *[f"{letter}XYZ{number}" for letter in "ABFGH" for number in (3, 4, 11)],
]
INDICES = {
    "WIDE": CODES,
    "TWIN_A": CODES[:5],
    "TWIN_B": CODES[:5],
    "KIN": CODES[1:5],
    "SOLO": CODES[9:10],
}

EDGE_CASE_CODES = [
    None,
    "",
    "  ",
    " DUVRA3",
    "duvra3",
    "A/B=%2F",
    "0012",
    "É\U0001f600",
    "Ａ",
    "a*[b]{c}",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    'SAYS "HI", LTDA',
    "TWO\nLINES\r\n",
    " padded ",
    "BACK\\SLASH",
    "Ação",
    "X" * 5000,
]
EDGE_CASE_TYPES = [None, "", " on  NM", "pn", "UNT N2", "ONX"]
EDGE_CASE_SEGMENTS = [None, "", " ", "N/A", "Água"]
EDGE_CASE_WEIGHTS = [
    None,
    "",
    "-",
    "n/d",
    "1,5%",
    "R$ 5",
    "1.234,567",
    "2e1",
    "-3,1",
    "0",
    " 2,0 ",
    "1",
    "250",
    "0,3333333",
]
EDGE_CASE_QUANTITIES = [
    None,
    "",
    "-",
    "R$ 5",
    "1,234,567",
    "2,5E6",
    "-1.000",
    "0",
    " 12 ",
    "1.000.000.000",
    "0,5",
    "1 000",
]
EDGE_CASE_PRICES = [None, 0.0, -2.5, 1000.0]
EDGE_CASE_FIELDS = [
    None,
    "",
    "-",
    "12,50",
    "NaN",
    "5d",
    "1_000",
    "+5",
    " 1e3 ",
    "-inf",
    7,
    2.25,
    True,
    'a "b" \\ 1.50,',
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    "{}",
    '[{"results": [{"cod": "A"}], "Records": []}]',
    '{"results": [{"cod": "A"}], "Records": [',
    '{"results": [], "Records": []}',
    '{"results": [], "Records": []} and more',
    '{"results": null, "Records": null}',
    '{"results": "none", "Records": "none"}',
    '{"results": {"cod": "A"}, "Records": {"s3": {}}}',
    '{"results": [{"cod": "A"}, null], "Records": [null]}',
    '{"results": [{"cod": "A"}, 7], "Records": [7, {}]}',
    '{"results": [[{"cod": "A"}]], "Records": [{"s3": "gone"}]}',
    '{"page": {"totalRecords": 3}}',
    '{"page": "first", "results": [{}]}',
]

# Daily refined output of the typed rows with four bad partitions: missing, duplicated, wrong weights and no raw rows.
_CORRUPTED_REFINED_SQL = f"""
    WITH sound AS ({TYPED_BY_DAY})
    SELECT * REPLACE (peso_total_carteira + (partition_date = '{DAYS[3]}')::INT AS peso_total_carteira)
    FROM sound WHERE partition_date <> '{DAYS[1]}'
    UNION ALL SELECT * FROM sound WHERE partition_date = '{DAYS[2]}'
    UNION ALL SELECT * REPLACE (partition_date + 1 AS partition_date) FROM sound WHERE partition_date = '{DAYS[4]}'"""


def write_tables(data_dir: Path, empty: bool = False, seed: int = 7) -> str:
    """Write every input table to ``data_dir`` and return its path."""
    rng = Random(seed)
    portfolio = list(_with_duplicates(rng, _generate_portfolio(rng)))
    table_specs = {
        "raw_portfolio": (tables.RAW_PORTFOLIO_SCHEMA, portfolio),
        "raw_portfolio_typed": (
            TYPED_SCHEMA,
            [_to_typed_row(rng, row) for row in portfolio[::5]],
        ),
        "raw_carteira": (
            CARTEIRA_SCHEMA,
            _select_columns(
                portfolio, "asset", "type", "segment", "theoricalqty", "part"
            ),
        ),
        "raw_positions": (
            POSITIONS_SCHEMA,
            _select_columns(portfolio, "cod", "segment", "part"),
        ),
        "raw_quotes": (
            tables.RAW_QUOTES_SCHEMA,
            _with_duplicates(rng, _generate_quotes(rng)),
        ),
        "portfolio_payloads": (
            tables.PAYLOADS_SCHEMA,
            _generate_fetches(rng, ["segment", "part", "theoricalQty"]),
        ),
        "quote_payloads": (
            tables.PAYLOADS_SCHEMA,
            _generate_fetches(rng, ["prcAbert", "prcFchmt", "prcMax", "voltot"]),
        ),
        "object_notifications": (
            tables.NOTIFICATIONS_SCHEMA,
            _generate_notifications(rng, portfolio),
        ),
        "etl_runs": (tables.RUNS_SCHEMA, _generate_runs(rng)),
        "orders": ("o_orderkey bigint, o_custkey bigint", [(1, 5), (2, None)]),
    }
    for name, (schema, rows) in table_specs.items():
        pq.write_table(
            make_arrow_table(schema, [] if empty else rows),
            data_dir / f"{name}.parquet",
        )
    pq.write_table(
        connect_duckdb(str(data_dir)).sql(_CORRUPTED_REFINED_SQL).to_arrow_table(),
        data_dir / "stored_refined.parquet",
    )
    return str(data_dir)


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: Sequence, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: Random, day: date) -> datetime:
    """Pick one of a few fixed times on ``day`` so that fetch, arrival and run timestamps often tie."""
    return datetime.combine(
        day,
        rng.choice([time(0), time(9), time(9, 5), time(20), time(23, 59, 59, 999_999)]),
    )


def _with_duplicates(rng: Random, rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        yield from [row] * _maybe_edge_case(rng, 1, [2, 3], 0.08)


def _generate_portfolio(rng: Random) -> Iterator[dict]:
    files = [
        (day, index)
        for day in DAYS
        for index in INDICES
        for _ in range(_maybe_edge_case(rng, 1, [0, 2, 3], 0.3))
    ]
    for day, index in files:
        fetched_at = _random_timestamp(rng, day)
        delay = timedelta(hours=_maybe_edge_case(rng, 0, [-1, 1, 11, 24, 200], 0.4))
        edge_case_args = ([None], 0.3) if index == "SOLO" else (EDGE_CASE_CODES, 0.05)
        for code in (code for code in INDICES[index] if rng.random() < 0.9):
            yield {
                "cod": _maybe_edge_case(rng, code, *edge_case_args),
                "asset": _maybe_edge_case(
                    rng,
                    f"{code[0]} HOLDING S/A",
                    EDGE_CASE_NAMES if code < "C" else [None, " "],
                ),
                "type": _maybe_edge_case(
                    rng, "ON  NM" if code.endswith("3") else "PN", EDGE_CASE_TYPES
                ),
                "segment": _maybe_edge_case(
                    rng, "Banks" if code < "E" else "Mining", EDGE_CASE_SEGMENTS, 0.3
                ),
                "part": _maybe_edge_case(
                    rng,
                    f"{rng.lognormvariate(1, 1.2):.3f}".replace(".", ","),
                    EDGE_CASE_WEIGHTS,
                    0.3,
                ),
                "theoricalqty": _maybe_edge_case(
                    rng,
                    f"{rng.randrange(10**7):,}".replace(",", "."),
                    EDGE_CASE_QUANTITIES,
                    0.3,
                ),
                "data_processamento": fetched_at,
                "data_particao": day,
                "index_code": index,
                "source_key": f"data/data_particao={day}/{index}.parquet",
                "arrived_at": fetched_at + delay,
            }


def _to_typed_row(rng: Random, row: dict) -> dict:
    numbers = [
        None,
        0.0,
        -1.5,
        0.0004,
        0.1,
        0.9,
        1234.5,
        12345678.0,
        1e7,
        0.30000000000000004,
    ]
    return {**row, "part": rng.choice(numbers), "theoricalqty": rng.choice(numbers)}


def _select_columns(portfolio: list[dict], *columns: str) -> list[tuple]:
    """Select ``columns`` and the audit columns, skipping rows whose asset name is too long for a directory name."""
    filtered_rows = [row for row in portfolio if len(row["asset"] or "") < 100]
    return [
        tuple(row[name] for name in (*columns, "data_processamento", "data_particao"))
        for row in filtered_rows
    ]


def _generate_quotes(rng: Random) -> Iterator[dict]:
    for code in [*CODES[:12], None, ""]:
        close = 20.0
        for day in (
            day for day in DAYS[1:] for _ in range(_maybe_edge_case(rng, 1, [0, 2]))
        ):
            close = (
                close if code == CODES[3] else round(close * rng.uniform(0.9, 1.1), 2)
            )
            yield {
                "cod": code,
                "asset": _maybe_edge_case(rng, "QUOTED", EDGE_CASE_NAMES),
                "type": "ON",
                "prcabert": _maybe_edge_case(rng, close, EDGE_CASE_PRICES),
                "prcfchmt": _maybe_edge_case(
                    rng, close, [None, 0.0, -2.5, float("nan"), float("inf")], 0.04
                ),
                "prcmax": _maybe_edge_case(
                    rng, close + 1, [*EDGE_CASE_PRICES, float("nan")]
                ),
                "prcmin": _maybe_edge_case(
                    rng, close - 1, [*EDGE_CASE_PRICES, float("-inf")]
                ),
                "voltot": _maybe_edge_case(
                    rng, float(rng.randrange(1, 10**5)), EDGE_CASE_PRICES, 0.1
                ),
                "data_processamento": _random_timestamp(rng, day),
                "data_particao": day,
            }


def _generate_fetches(rng: Random, fields: list[str]) -> Iterator[tuple]:
    def make_result(code: str) -> dict:
        values = {
            field: _maybe_edge_case(rng, "1.5", EDGE_CASE_FIELDS, 0.5)
            for field in fields
            if rng.random() < 0.9
        }
        extra_fields = _maybe_edge_case(
            rng,
            {},
            [
                {"Cod": "other"},
                {"tags": [1, "a"]},
                {"issuer": {"cod": "inner", "rate": 0.5}},
            ],
        )
        return {
            "cod": _maybe_edge_case(rng, code, EDGE_CASE_CODES),
            "asset": rng.choice(EDGE_CASE_NAMES),
            **values,
            **extra_fields,
        }

    for fetch_id in rng.sample(range(1000), 150):
        index = rng.choice([*INDICES, "NEW"])
        results = [make_result(code) for code in INDICES.get(index, CODES[:2])]
        page = {
            "totalRecords": _maybe_edge_case(
                rng, len(results), [None, 0, 130, "130", 130.5], 0.4
            )
        }
        body = json.dumps(
            {"page": page, "results": results}, indent=rng.choice([None, 2])
        )
        status = _maybe_edge_case(rng, 200, [None, 304, 399, 400, 503])
        fetched_at = _random_timestamp(rng, rng.choice(DAYS[-8:]))
        yield fetch_id, index, fetched_at, status, _maybe_edge_case(
            rng, body, MALFORMED_BODIES, 0.4
        )


def _generate_notifications(rng: Random, portfolio: list[dict]) -> Iterator[tuple]:
    def make_event(key: str) -> dict:
        edge_case_keys = [
            None,
            key,
            key.upper(),
            f"tmp/{key}",
            f"{key}.crc",
            "data/.parquet",
            "data/a+b%20c.parquet",
        ]
        record = make_event_record(
            _maybe_edge_case(rng, key.replace("=", "%3D"), edge_case_keys, 0.3),
            rng.choice([None, "0A", "0B", "10"]),
            _maybe_edge_case(
                rng,
                "ObjectCreated:Put",
                [None, "ObjectRemoved:Delete", "ObjectTagging:Put"],
                0.3,
            ),
            bucket=_maybe_edge_case(rng, "example-raw-zone", [None, "", "other"]),
            size=rng.choice([None, 0, 5_000_000_000]),
        )
        return {
            **record,
            "eventTime": _maybe_edge_case(
                rng, "2025-03-09T02:30:00.123Z", [None, "", "yesterday"]
            ),
        }

    for notification_id in rng.sample(range(1000), 300):
        source_row = rng.choice(portfolio[:-200])
        body = json.dumps(
            {
                "Records": [
                    make_event(source_row["source_key"])
                    for _ in range(rng.choice([1, 1, 2, 4]))
                ]
            }
        )
        delay = timedelta(seconds=rng.choice([0, 300, 300.000001, 600]))
        yield notification_id, source_row["arrived_at"] + delay, _maybe_edge_case(
            rng, body, MALFORMED_BODIES, 0.2
        )


def _generate_runs(rng: Random) -> Iterator[tuple]:
    for run_id in rng.sample(range(1000), 70):
        state = _maybe_edge_case(
            rng, "SUCCEEDED", ["FAILED", "TIMEOUT", "RUNNING"], 0.5
        )
        yield run_id, _random_timestamp(rng, rng.choice(DAYS[:-3])), None, state, 0
