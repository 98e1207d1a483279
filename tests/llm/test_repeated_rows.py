"""Tests for the sharded operators on a skewed corpus dominated by one duplicated row."""

from __future__ import annotations

import random
from collections import Counter

from foliomill.llm.jaccard import find_jaccard_components
from foliomill.llm.substrings import remove_repeated_passages
from foliomill.llm.suffixes import remove_repeated_bytes
from tests.llm import test_substrings, test_suffixes
from tests.llm.corpora import row_multiset, brute_force_components, make_df, random_text

SHARD_BYTES = 10_000
COMMON, OTHER, LONE = (random_text(random.Random(seed), 60) for seed in range(3))
ROWS = [
    (1, f"{COMMON} more"),
    *[(5, COMMON)] * 100,
    (8, f"{OTHER} {COMMON}"),
    (9, LONE),
    (None, None),
]


def test_assigns_component_to_every_duplicate(spark):
    components_df = find_jaccard_components(
        make_df(spark, ROWS), shard_bytes=SHARD_BYTES
    )
    expected = zip(
        (doc_id for doc_id, _ in ROWS), brute_force_components(ROWS), strict=True
    )
    assert row_multiset(components_df, "doc_id", "component_id") == Counter(expected)


def test_removes_previously_seen_passages_from_every_duplicate(spark):
    cleaned_df = remove_repeated_passages(make_df(spark, ROWS), shard_bytes=SHARD_BYTES)
    assert row_multiset(
        cleaned_df, "doc_id", "n_words", "n_removed", "text"
    ) == test_substrings.brute_force_removals(ROWS, 13)


def test_removes_repeated_bytes_from_every_duplicate_and_preserves_carried_columns(
    spark,
):
    cleaned_rows = remove_repeated_bytes(
        make_df(spark, ROWS), carry=["shard"], shard_bytes=SHARD_BYTES
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), row.kept)
        for row in cleaned_rows
    )
    assert actual == test_suffixes.by_all_windows(ROWS, 200)
    assert {row.carried.shard for row in cleaned_rows} == {"extra"}
