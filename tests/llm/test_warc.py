"""Tests for writing, searching and reading WARC archives of synthetic pages."""

from __future__ import annotations

import gzip
from collections import Counter
from pathlib import Path

import pytest

from foliomill.llm.capture_index import url_key
from foliomill.llm.warc import (
    parse_record,
    read_records,
    resolve_revisits,
    write_archive,
)
from tests.llm.corpora import row_multiset, make_df

SCHEMA = "page_id long, url string, html string"
LARGE = "é" * 500
SMALL = "x" * 999
HOT = "http://hot.example.org/"
PAGES = [
    (1, "http://a.example.org/1", LARGE),
    (None, "http://a.example.org/none", LARGE),
    (3, "http://b.example.org/3", LARGE),
    (3, "http://b.example.org/3", LARGE),
    (4, "http://a.example.org/4", SMALL),
    (5, "http://a.example.org/5", SMALL),
    (6, None, None),
    (7, "not a url\r\nWARC-Type: revisit é", ""),
    (8, "http://a.example.org/" + "long/" * 500, "\r\n\r\nWARC/1.1\r\n\r\n" * 100_000),
    *((page_id, HOT, f"<p>{page_id}</p>") for page_id in range(10, 210)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "an archive")
    write_archive(
        make_df(spark, PAGES, SCHEMA), archive_dir, file_records=40, block_lines=7
    )
    return archive_dir


def test_round_trip_preserves_every_page_and_payload(spark, archive):
    records_df = resolve_revisits(
        read_records(make_df(spark, PAGES, SCHEMA), archive), "payload"
    )
    revisits = {1: ("revisit", 3), None: ("revisit", 3)}
    expected = [
        (i, (html or "").encode(), *revisits.get(i, ("response", None)))
        for i, _, html in PAGES
    ]
    assert row_multiset(
        records_df, "page_id", "payload", "record_type", "refers_to"
    ) == Counter(expected)


def test_url_lookup_returns_all_captures_unless_page_id_is_given(spark, archive):
    matched_requests = [
        (None, "HTTPS://www.hot.example.org:443#top"),
        (4, "http://a.example.org/4"),
    ]
    unmatched_requests = [
        (9, "http://a.example.org/5"),
        (None, "http://zz.example.zz/"),
        (None, "!"),
    ]
    requests_df = make_df(
        spark, matched_requests + unmatched_requests, "page_id long, url string"
    )
    assert row_multiset(read_records(requests_df, archive), "page_id") == Counter(
        (i,) for i in [4, *range(10, 210)]
    )


def test_files_are_standard_gzip_with_sorted_index_lines(archive):
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(archive).glob("records/*.warc.gz")
    )
    assert content.startswith(b"WARC/1.1\r\n") and content.count(
        b"WARC-Record-ID"
    ) == len(PAGES)
    assert content.count(LARGE.encode()) == 2
    index_parts = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in Path(archive).glob("index/*.cdx.gz")
    ]
    lines = [line for part in sorted(index_parts) for line in part]
    assert len(lines) == len(PAGES) and lines == sorted(lines)


def test_url_key_reverses_host():
    assert (
        url_key("https://user@www.Example.org:8080/a b?z=1&b=2#top")
        == "org,example:8080)/a%20b?b=2&z=1"
    )
    assert url_key("example.org") == "org,example)/" and url_key(None) == ")/"


def test_rejects_truncated_record_and_existing_archive(spark, archive):
    with pytest.raises(ValueError, match="whole WARC record"):
        parse_record(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, [], SCHEMA), archive)


def test_empty_archive_returns_no_records(spark, tmp_path):
    write_archive(make_df(spark, [], SCHEMA), str(tmp_path / "empty"))
    assert (
        read_records(make_df(spark, PAGES[:1], SCHEMA), str(tmp_path / "empty")).count()
        == 0
    )
