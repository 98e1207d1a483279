"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from foliomill.llm import linking
from foliomill.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_edges,
)
from tests.llm.corpora import (
    row_multiset,
    brute_force_components,
    apply_random_edits,
    make_df,
    random_text,
    shingles_of,
    make_adversarial_corpus,
)


@pytest.mark.parametrize(
    ("percent", "width", "task_links"), [(80, 5, 10_000), (50, 2, 25)]
)
def test_components_match_brute_force(spark, monkeypatch, percent, width, task_links):
    monkeypatch.setattr(linking, "_TASK_LINKS", task_links)
    words = random_text(random.Random(5), 15).split()
    # With five-word shingles, the first two documents are exactly at the threshold (8/10) and the third is below it.
    boundary_rows = [
        (3000, " ".join(words[:12])),
        (3001, " ".join(words[:14])),
        (3002, " ".join(words[2:])),
    ]
    rows = make_adversarial_corpus() + boundary_rows
    components = brute_force_components(rows, percent, width)
    expected = [
        (doc_id, len(shingles_of(text, width)), root)
        for (doc_id, text), root in zip(rows, components, strict=True)
    ]
    assert row_multiset(
        find_jaccard_components(
            make_df(spark, rows), percent / 100, width, shard_bytes=40_000
        )
    ) == Counter(expected)


def test_edges_match_all_distinct_set_pairs_at_or_above_threshold(spark):
    texts = [text for _, text in make_adversarial_corpus(2)]
    edges_df, members_df = find_jaccard_edges(make_df(spark, enumerate(texts)))
    shingle_sets = {
        row.set_id: shingles_of(texts[row.doc_id]) for row in members_df.collect()
    }
    actual = Counter(
        (frozenset([shingle_sets[src], shingle_sets[dst]]), similarity)
        for src, dst, similarity in edges_df.collect()
    )
    pairs = (
        (frozenset([a, b]), len(a & b) / len(a | b))
        for a, b in combinations(set(map(shingles_of, texts)), 2)
    )
    assert actual and actual == Counter(pair for pair in pairs if pair[1] >= 0.8)


def test_deduplication_keeps_one_full_row_per_component_without_verifying_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_verify = linking._verified
    candidate_pairs = []
    base_text = random_text(rng, 300)
    unrelated_text = random_text(rng, 50)
    rows = [(i, apply_random_edits(rng, base_text, 1)) for i in range(10, 410)] + [
        (1, unrelated_text),
        (1, unrelated_text),
        (2, None),
        (3, ""),
    ]

    def record_and_verify(pairs_df, *args):
        candidate_pairs.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", record_and_verify)
    docs_df = make_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], (1, unrelated_text), (2, None), (3, "")]
    )
    assert len(candidate_pairs) == len(set(candidate_pairs)) < 10 * len(rows)


def test_deduplication_is_independent_of_input_order(spark):
    rows = [(1, "one and the same", source) for source in "abcd"]
    schema = "doc_id long, text string, source string"
    results = [
        drop_near_duplicates(make_df(spark, input_rows, schema)).collect()
        for input_rows in (rows, rows[::-1])
    ]
    assert len(results[0]) == 1 and results[0] == results[1]


def test_similarity_filters_reject_independently_and_accept_similar_pair(spark):
    hashes = np.random.default_rng(0).integers(0, 2**63, 300).astype(np.uint64)
    # (start, end, set size) for a similar set, then sets that fail the length, positional and suffix filters.
    right_specs = np.array(
        [(5, 105, 100), (0, 130, 130), (0, 80, 100), (200, 300, 100)]
    ).T
    left_specs = np.array([(0, 100, 100)] * 4).T
    profiles = pa.table(
        {
            "one": linking.build_suffix_profiles(hashes, *left_specs),
            "other": linking.build_suffix_profiles(hashes, *right_specs),
        }
    )
    result_df = spark.createDataFrame(profiles).select(
        linking.passes_similarity_filters(col("one"), col("other"), Fraction(4, 5))
    )
    assert [row[0] for row in result_df.collect()] == [True, False, False, False]


def test_empty_input_has_no_components(spark):
    assert find_jaccard_components(make_df(spark, [])).count() == 0
