"""Tests for seed-and-extend substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from foliomill.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    Doc,
    row_multiset,
    make_df,
    make_adversarial_corpus,
    split_words,
)


def brute_force_removals(rows: list[Doc], width: int) -> Counter:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen, results = {}, Counter()
    for doc_id, sort_key, words in sorted(docs, key=lambda doc: doc[1]):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + width]), sort_key)
                < sort_key
            ):
                removed_positions.update(range(start, start + width))
        results[
            doc_id,
            len(words),
            len(removed_positions),
            " ".join(
                word for i, word in enumerate(words) if i not in removed_positions
            ),
        ] += 1
    return results


@pytest.mark.parametrize("width", [13, 50, 1])
def test_removals_match_brute_force(spark, width):
    rows = make_adversarial_corpus(width)
    cleaned_df = remove_repeated_passages(
        make_df(spark, rows), width, shard_bytes=20_000
    )
    assert row_multiset(
        cleaned_df, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_removals(rows, width)


def test_spans_are_maximal_repeats_meeting_min_length(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "x a b c d e y f g h z e f g h"),
        (3, "p q r s p q r s"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_df(spark, rows), 4).collect()
    }
    assert (
        list(map(tuple, rows_by_id[2].spans)) == [(1, 6), (11, 15)]
        and rows_by_id[2].text == "x y f g h z"
    )
    assert rows_by_id[1].spans == rows_by_id[3].spans == []


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    cleaned_df = remove_repeated_passages(make_df(spark, rows))
    assert row_multiset(
        cleaned_df, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_removals(rows, 13)
