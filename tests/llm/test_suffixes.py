"""Tests for BWT merging against sorted suffixes, and byte deduplication against brute-force window counts."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from foliomill.llm import arrays, bwt, suffixes
from tests.llm.corpora import (
    Doc,
    row_multiset,
    make_df,
    random_text,
    make_adversarial_corpus,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


def by_all_windows(rows: list[Doc], width: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + width]
        for _, data in encoded_docs
        for start in range(len(data) - width + 1)
    )
    results = Counter()
    for doc_id, data in encoded_docs:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                removed_mask[start : start + width] = True
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        results[
            doc_id,
            len(data),
            int(removed_mask.sum()),
            n_spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        ] += 1
    return results


def compute_removals(spark, rows: list[Doc], width: int) -> Counter:
    cleaned_df = suffixes.remove_repeated_bytes(
        make_df(spark, rows), width, shard_bytes=40_000, group_bytes=50_000
    )
    return row_multiset(
        cleaned_df.select("doc_id", "n_bytes", "n_removed", size("spans"), "kept")
    )


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.sampled_from([1, 4, 64]))
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards, depth):
    strings = [string for shard in shards for string in shard]
    merged = bwt.MergedBWT(
        [
            bwt.transform(*arrays.flatten_binary_column(pa.array(shard)))
            for shard in shards
        ],
        depth,
    )
    locations = zip(*merged.locate(merged.interleave[len(strings) :]), strict=True)
    actual_suffixes = [
        strings[string_idx][-length:] for string_idx, length in locations
    ]
    assert Counter(actual_suffixes) == Counter(
        string[start:] for string in strings for start in range(len(string))
    )
    prefixes = [suffix[:depth] for suffix in actual_suffixes]
    assert prefixes == sorted(prefixes)
    lcp_lengths = np.minimum(merged.common_prefixes()[len(strings) :], depth)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)
    ]


@pytest.mark.parametrize("width", [200, 25])
def test_removals_match_brute_force(spark, width):
    at_threshold, below_threshold = (
        random_text(random.Random(seed), 80).replace("é", "e")[: width - seed]
        for seed in (0, 1)
    )
    rows = make_adversarial_corpus(width) + [
        (3000, at_threshold),
        (3001, f"<{at_threshold}>"),
        (3002, below_threshold),
        (3003, below_threshold),
    ]
    assert compute_removals(spark, rows, width) == by_all_windows(rows, width)


def test_splitting_hot_routes_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_HOT_ROUTES", ((2, 31), (6, 3), (20, 0)))
    rows = make_adversarial_corpus(3)
    assert compute_removals(spark, rows, 200) == by_all_windows(rows, 200)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert compute_removals(spark, rows, 200) == by_all_windows(rows, 200)


def test_drops_incomplete_utf8_sequences(spark):
    # The first row is deliberately invalid UTF-8.
    bytes_df = spark.createDataFrame(
        [(b"caf\xc3 \xa9t\xc3\xa9",), ("né�".encode(),)], "kept binary"
    )
    assert row_multiset(
        bytes_df.select(suffixes.decode_valid_utf8(col("kept")))
    ) == Counter([("caf té",), ("né�",)])
