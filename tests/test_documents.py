"""Tests for parsing fetched payloads and notifications. The malformed bodies are synthetic test data."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timezone
from math import inf
from random import Random

import pytest

from foliomill.quality.fetches import (
    compute_fetch_metrics,
    compute_field_drift,
    find_truncated_fetches,
)
from foliomill.sources.documents import read_document_files
from foliomill.sources.notifications import get_dispatch_decisions, parse_records
from foliomill.sources.payloads import (
    PORTFOLIO_FEED,
    QUOTE_FEED,
    discover_feed,
    extract_raw_rows,
)
from tests.building import (
    at,
    make_fetch,
    make_notification,
    notifications,
    make_payloads_df,
    make_event_record,
)
from tests.comparing import assert_rows_equal

RAW_FILE = "data/day/a.parquet"


def make_payloads_with_bodies(spark, *bodies):
    return make_payloads_df(
        spark, [make_fetch(fetch_id, body=body) for fetch_id, body in enumerate(bodies)]
    )


def test_fetch_outcome_uses_first_matching_rule(spark):
    cases = [
        (None, "{}", "no_response", None, None),
        (400, '{"results": [{}]}', "http_error", None, None),
        (200, None, "bad_json", None, None),
        (200, '{"results": [{"cod": "A"}', "bad_json", None, None),
        (200, '[{"results": []}]', "bad_json", None, None),
        (200, "{}, {}", "bad_json", None, None),
        (200, "{'results': []}", "bad_json", None, None),
        (200, '{"results": null}', "bad_results", None, None),
        (200, '{"results": [{}, "A"]}', "bad_results", None, None),
        (200, '{"results": "[{}]"}', "bad_results", None, None),
        (200, '{"Results": [{"cod": "A"}]}', "empty", 0, 2),
        (399, ' {"results": []}\n', "empty", 0, 2),
        (200, '{"results": [{"cod": null}, {"Cod": {"inner": 1}}, {}]}', "ok", 3, 4),
    ]
    fetches_df = make_payloads_df(
        spark,
        [
            make_fetch(i, http_status=case[0], body=case[1])
            for i, case in enumerate(cases)
        ],
    )
    metrics_df = compute_fetch_metrics({"portfolio": fetches_df}).drop(
        "feed", "index_code"
    )
    assert_rows_equal(
        metrics_df, [(fetch_id, *case[2:]) for fetch_id, case in enumerate(cases)]
    )


def test_string_fields_preserve_number_formatting(spark):
    literals = [
        "1.50",
        "0.0004",
        "-0",
        "1E+3",
        "12345678.0",
        "123456789012345678901234567890",
    ]
    results = ", ".join(
        rf'{{"asset": "\"a\": 1.50, ç\\", "part" : {number} }}' for number in literals
    )
    raw_df = extract_raw_rows(
        make_payloads_with_bodies(spark, f'{{"results": [{results}]}}'), PORTFOLIO_FEED
    )
    expected = [
        (position, '"a": 1.50, ç\\', number) for position, number in enumerate(literals)
    ]
    assert_rows_equal(raw_df.select("result_index", "asset", "part"), expected)


def test_parses_large_document_without_truncation(spark):
    results = (
        [{"asset": '\\"' * 50_000, "part": 0.5}]
        + [{"cod": "A", "theoricalQty": 7}] * 50_000
        + [{"part": 4e-4}]
    )
    raw_df = extract_raw_rows(
        make_payloads_with_bodies(spark, json.dumps({"results": results})),
        PORTFOLIO_FEED,
    )
    assert_rows_equal(
        raw_df.dropna(subset=["part"]).select("result_index", "part"),
        [(0, "0.5"), (50_001, "0.0004")],
    )


def test_price_fields_parse_to_double_or_null(spark):
    body = '{"results": [{"prcAbert": 1.25e1, "prcFchmt": " +5 ", "prcMax": "inf", "prcMin": "12,50", "voltot": true}]}'
    raw_df = extract_raw_rows(make_payloads_with_bodies(spark, body), QUOTE_FEED)
    assert_rows_equal(
        raw_df.select("prcabert", "prcfchmt", "prcmax", "prcmin", "voltot"),
        [(12.5, 5.0, inf, None, None)],
    )


def test_field_drift_distinguishes_json_types_and_uses_last_duplicate_key(spark):
    result = '{"a": "12", "b": 12, "c": "true", "d": false, "e": null, "f": "[1]", "g": [], "h": {}, "i": 1, "i": ""}'
    drift_df = compute_field_drift(
        {
            "quote": make_payloads_with_bodies(
                spark, f'{{"results": [{result}, {result}]}}'
            )
        }
    )
    json_types = [
        "string",
        "number",
        "string",
        "boolean",
        "null",
        "string",
        "array",
        "object",
        "string",
    ]
    expected = [
        (name, json_type, 2, 1) for name, json_type in zip("abcdefghi", json_types)
    ]
    assert_rows_equal(
        drift_df.select("field_name", "json_type", "element_count", "fetch_count"),
        expected,
    )


def test_discover_feed_infers_undeclared_fields(spark):
    fetches_df = make_payloads_with_bodies(
        spark,
        '{"results": [{"z.z": "A", "voltot": "5", "newField": 1.50}, {"z.z": "B"}]}',
        "{",
    )
    feed = discover_feed(fetches_df, "any")
    raw_df = extract_raw_rows(fetches_df, feed)
    assert raw_df.schema.simpleString() == feed.landed_schema().simpleString()
    assert_rows_equal(
        raw_df.select("`z.z`", "voltot", "newfield"),
        [("A", 5.0, "1.50"), ("B", None, None)],
    )
    with pytest.raises(ValueError, match="land as cod"):
        discover_feed(
            make_payloads_with_bodies(spark, '{"results": [{"cod": 1, "Cod": 2}]}'),
            "any",
        )


class Number(str):
    """A JSON number stored as its original literal text."""


def mutated_documents(count):
    """Yield JSON documents with edge-case values, about half of them corrupted at a random offset."""
    rng = Random(9)
    values = [
        "1.50",
        "-0",
        "0",
        "-7",
        "2E+3",
        "1e-2",
        "true",
        "null",
        "[]",
        '{"part": 0.10}',
        '["a", 1.0]',
        '""',
    ]
    values += [
        json.dumps(text)
        for text in ("1.50", '"part": 2.0,', "\\", "]}", "ç", "a: NaN", "$1")
    ]
    for _ in range(count):
        padding = rng.choice(["", " ", "\n\t"])
        fields = [
            f'"{name}"{padding}:{padding}{rng.choice(values)}{padding}'
            for name in ("cod", "part", "part", 'x\\"y')
        ]
        results = ",".join(
            "{" + ",".join(rng.sample(fields, rng.randrange(5))) + "}" for _ in range(2)
        )
        text = f'{{"page":{rng.choice(values)},"results":[{results}],"tail":{rng.choice(values)}}}'
        offset = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'{}[]",:\\.-0e '])
        yield (
            text
            if rng.random() < 0.5
            else text[:offset] + replacement + text[offset + rng.randrange(3) :]
        )


def results_by_python(text):
    try:
        document = json.loads(text, parse_float=Number, parse_int=Number)
    except ValueError:
        return None
    results = document.get("results", []) if isinstance(document, dict) else None
    return (
        results
        if isinstance(results, list)
        and all(isinstance(result, dict) for result in results)
        else None
    )


def test_parsing_matches_strict_parser_on_fuzzed_documents(spark):
    bodies = list(mutated_documents(10_000))
    fetches_df = make_payloads_with_bodies(spark, *bodies)
    valid_results = {
        fetch_id: results
        for fetch_id, results in enumerate(map(results_by_python, bodies))
        if results is not None
    }
    counts_df = (
        compute_fetch_metrics({"any": fetches_df})
        .select("fetch_id", "row_count")
        .dropna()
    )
    assert_rows_equal(
        counts_df,
        [(fetch_id, len(results)) for fetch_id, results in valid_results.items()],
    )

    actual_parts = {
        (row.fetch_id, row.result_index): row.part
        for row in extract_raw_rows(fetches_df, PORTFOLIO_FEED).collect()
    }
    expected_parts = {
        (fetch_id, i): result.get("part")
        for fetch_id in valid_results
        for i, result in enumerate(valid_results[fetch_id])
    }
    assert actual_parts.keys() == expected_parts.keys()
    assert all(
        actual_parts[key] == part
        for key, part in expected_parts.items()
        if part is None or isinstance(part, str)
    )

    json_types = {
        str: "string",
        Number: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    elements = [result for results in valid_results.values() for result in results]
    field_counts = Counter(
        (name, json_types[type(value)])
        for result in elements
        for name, value in result.items()
    )
    drift_df = compute_field_drift({"any": fetches_df}).select(
        "field_name", "json_type", "element_count"
    )
    assert_rows_equal(
        drift_df, [(*field, count) for field, count in field_counts.items()]
    )


def test_distinguishes_page_limit_from_incomplete_response(spark):
    record_counts = [(250, 120), (250, 119), (3, 3), ("9", 3)]
    bodies = [
        json.dumps({"page": {"totalRecords": total}, "results": [{}] * received})
        for total, received in record_counts
    ]
    truncated_df = find_truncated_fetches(
        make_payloads_with_bodies(spark, *bodies)
    ).select("fetch_id", "cause", "weight_received")
    assert_rows_equal(truncated_df, [(0, "page_limit", 120.0), (1, "cut_short", 119.0)])


def test_dispatch_uses_first_malformed_or_raw_file_record(spark):
    unrelated = make_event_record("tmp/a.parquet")
    malformed = make_event_record(None)
    messages = [
        make_notification(
            1,
            unrelated,
            make_event_record(RAW_FILE, event="ObjectRemoved:Delete"),
            malformed,
            make_event_record("data/b.parquet"),
        ),
        make_notification(2, unrelated, malformed, make_event_record(RAW_FILE)),
        make_notification(
            3,
            unrelated,
            make_event_record("Data/a.parquet"),
            make_event_record("data/a.PARQUET"),
        ),
        make_notification(4),
        make_notification(5, body='{"Records": null}'),
        make_notification(6, make_event_record(RAW_FILE, size="large"), "not a record"),
    ]
    assert_rows_equal(
        get_dispatch_decisions(notifications(spark, messages)).drop("received_at"),
        [
            (1, 200, "started", "raw", RAW_FILE, 1),
            (2, 500, "error", None, None, None),
            (3, 200, "ignored", None, None, None),
            (4, 200, "ignored", None, None, None),
            (5, 500, "error", None, None, None),
            (6, 200, "started", "raw", RAW_FILE, 0),
        ],
    )


def test_event_times_are_parsed_as_utc(spark):
    time_strings = [
        "2025-03-03T09:00:00.000Z",
        "2025-03-03T06:00:00-03:00",
        "2025-03-03 09:00:00",
    ]
    time_strings += ["2025-13-03T09:00:00Z", "9"]
    message = make_notification(
        1,
        *[{**make_event_record(RAW_FILE), "eventTime": text} for text in time_strings],
    )
    times_df = parse_records(notifications(spark, [message])).select(
        "record_index", "event_time"
    )
    assert_rows_equal(times_df, enumerate([at(3), at(3), at(3), None, None]))


def test_reads_json_files_as_fetches_with_index_code_from_filename(spark, tmp_path):
    mtime = datetime(2025, 3, 3, 9, tzinfo=timezone.utc).timestamp()
    for name, content in {
        "IDX_1.json": b'{"a": "\xc3\xa7"}',
        "BAD.json": b"\xff{}",
        "notes.txt": b"{}",
    }.items():
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    fetches_df = read_document_files(spark, str(tmp_path)).drop("fetch_id")
    assert_rows_equal(
        fetches_df, [("IDX", at(3), 200, '{"a": "ç"}'), ("BAD", at(3), 200, None)]
    )


def test_dispatch_rejects_string_records_and_trailing_content(spark):
    valid_message = make_notification(1, make_event_record(RAW_FILE))
    messages = [
        valid_message,
        make_notification(2, json.dumps(make_event_record(RAW_FILE))),
        make_notification(3, make_event_record(RAW_FILE), "a string"),
        make_notification(4, body=valid_message["body"] + '],"closed":true}'),
        make_notification(5, body=valid_message["body"] + '],"seal":1}'),
    ]
    outcomes_df = get_dispatch_decisions(notifications(spark, messages)).select(
        "notification_id", "outcome"
    )
    assert_rows_equal(
        outcomes_df,
        [(1, "started"), (2, "error"), (3, "started"), (4, "error"), (5, "error")],
    )


def test_discover_feed_enforces_max_fields(spark):
    with pytest.raises(ValueError, match="more than 3 fields"):
        discover_feed(
            make_payloads_df(spark, [make_fetch(1, "A")]), "narrow", max_fields=3
        )
