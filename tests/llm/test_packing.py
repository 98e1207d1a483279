"""Tests comparing packing plans with known optima, and packed sequences with the tokenizer's token IDs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from foliomill.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from foliomill.llm.packing_plan import pack_best_fit, solve_knapsack, plan_sequences
from foliomill.llm.queries import WORD_TOKENIZER
from foliomill.llm.vocabulary import vocabulary_path
from foliomill.llm.word_tokens import WordEncoder
from foliomill.session import using_settings
from tests.llm.corpora import row_multiset, make_df, make_adversarial_corpus

EDGE_CASE_TEXTS = [
    "It's A.B.C., isn't it?!",
    "é ́x İstanbul ΟΔΟΣ\x1c\x85\xa0",
    "Big a<|endoftext|>. <|ENDOFTEXT|>",
    "",
]
EDGE_CASE_TEXTS += ["J\u030c has no composed Capital"]


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 3, 50, 10**9]), min_size=1, max_size=30))
def test_plan_packs_every_piece_once_within_capacity(counts):
    plan = plan_sequences(np.array([0, *counts]))
    packed_counts = Counter()
    for lengths, num_sequences in plan.items():
        assert 0 < sum(lengths) <= len(counts) and num_sequences > 0
        packed_counts.update(
            {
                length: count * num_sequences
                for length, count in Counter(lengths).items()
            }
        )
    assert packed_counts == +Counter(dict(enumerate(counts, 1)))


def test_linear_program_outperforms_best_fit_on_adversarial_input():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert pack_best_fit(Counter(), histogram).total() == 11_000
    assert 9000 <= plan_sequences(histogram).total() <= 9200


def test_knapsack_allows_repeated_lengths():
    assert solve_knapsack(np.array([0, 0, 3, 5, 0, 0, 0, 0.0])).tolist() == [
        0,
        0,
        3,
        5,
        6,
        8,
        10,
        11,
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = WordEncoder(tokenizer)
    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1]):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packs_all_tokens_contiguously_with_little_unused_capacity(spark):
    path = vocabulary_path(WORD_TOKENIZER)
    capacity = 512
    rows = make_adversarial_corpus() + list(enumerate(EDGE_CASE_TEXTS, 3000))
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            expected[
                doc_id, piece_index, start, ids[start : start + capacity].tobytes()
            ] += 1

    packed_df = pack_pieces(
        tokenize_into_pieces(make_df(spark, rows), path, capacity), capacity
    )
    packed_rows = packed_df.orderBy("offset").collect()
    sequences = defaultdict(list)
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in packed_rows)
        == expected
    )
    for row in packed_rows:
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_tokens = accumulate(
            (len(row.ids) // 4 for row in pieces), initial=0
        )
        assert [row.offset for row in pieces] == offsets and total_tokens <= capacity
    histogram = np.bincount([row.length for row in packed_rows], minlength=capacity + 1)
    assert len(sequences) <= pack_best_fit(Counter(), histogram).total() + 1
    expected_sequences = Counter(
        (sequence_id, b"".join(row.ids for row in pieces))
        for sequence_id, pieces in sequences.items()
    )
    assert (
        row_multiset(assemble_sequences(packed_df), "sequence_id", "ids")
        == expected_sequences
    )


def test_duplicate_rows_get_unique_slots_without_partition_skew(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = pack_pieces(
            make_df(spark, [(1, "same")] * 2000).withColumn("length", lit(4)), 8
        )
        packed_rows = packed_df.select(
            "sequence_id", "offset", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in packed_rows) == [
        (sequence_id, offset) for sequence_id in range(1000) for offset in (0, 4)
    ]
    assert max(Counter(row.task for row in packed_rows).values()) < len(packed_rows) / 3


def test_handles_invalid_lengths_and_empty_input(spark):
    pieces_df = spark.createDataFrame(
        [(None, 7, 7), (0, 7, 7), (9, 7, 7), (8, 7, 7)],
        "length int, offset int, rank int",
    )
    expected = [
        (None, 7, None, None),
        (0, 7, None, None),
        (9, 7, None, None),
        (8, 7, 0, 0),
    ]
    assert row_multiset(pack_pieces(pieces_df, 8)) == Counter(expected)
    assert (
        pack_pieces(
            tokenize_into_pieces(make_df(spark, []), vocabulary_path(WORD_TOKENIZER))
        ).count()
        == 0
    )
