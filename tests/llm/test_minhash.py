"""Tests comparing MinHash estimates with exact Jaccard similarity, and LSH banding with brute force."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from foliomill.llm.minhash import compare_texts, find_near_duplicates
from foliomill.workspace import get_shared_folder
from tests.llm.corpora import (
    row_multiset,
    brute_force_components,
    apply_random_edits,
    make_df,
    random_text,
    shingles_of,
    make_adversarial_corpus,
)


def test_minhash_approximates_jaccard_similarity(spark):
    rng = random.Random(0)
    base_text = random_text(rng, 400)
    long_text = random_text(rng, 100_000)
    pairs = [
        (base_text, apply_random_edits(rng, base_text, num_edits))
        for num_edits in (0, 3, 10, 30, 100)
    ]
    pairs += [
        (base_text, random_text(rng, 400)),
        (long_text, long_text[: len(long_text) // 2]),
        (None, ""),
        (None, "word"),
        ("A b", "a\nB"),
    ]
    results = compare_texts(
        make_df(spark, pairs, "one string, other string"), "one", "other"
    ).collect()
    assert len(results) == len(pairs)
    for row, (left_result, right_result) in results:
        left_shingles = shingles_of(row.one)
        right_shingles = shingles_of(row.other)
        similarity = (
            len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
            if left_shingles | right_shingles
            else 1
        )
        assert (
            left_result.likeness == 1 and abs(right_result.likeness - similarity) < 0.13
        )
        assert (left_result.fingerprint == right_result.fingerprint) == (
            left_shingles == right_shingles
        )


def test_verified_lsh_components_match_brute_force(spark):
    rows = make_adversarial_corpus(1)
    expected = zip(
        (doc_id for doc_id, _ in rows), brute_force_components(rows), strict=True
    )
    assert row_multiset(find_near_duplicates(make_df(spark, rows))) == Counter(expected)
    assert not list(Path(get_shared_folder(spark)).rglob("sketches_*"))


def test_empty_input_returns_empty_results(spark):
    assert (
        find_near_duplicates(make_df(spark, [])).count()
        == compare_texts(make_df(spark, []), "text").count()
        == 0
    )
