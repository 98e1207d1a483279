"""Tests for each pipeline stage in isolation, on edge-case rows that upstream stages would filter out."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.llm.corpora import row_multiset, make_df
from tests.llm.test_queries import DOCUMENTS_SCHEMA, most_common_clean_words

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
EMPTY_TEXT_ROWS = [
    (None,) * 5,
    (1, None, "en", "web", 7),
    (2, "", None, None, 0),
    (2, "", None, None, 0),
]


@pytest.fixture(scope="module")
def worded(sample_dir) -> list[tuple]:
    """Return synthetic non-empty documents: one very long, one with a null ID, and one duplicated."""
    rng = random.Random(0)
    words = most_common_clean_words(sample_dir)
    long_text, null_id_text, duplicate_text = (
        " ".join(rng.choices(words, k=size)) for size in (60_000, 100, 100)
    )
    return [
        (3, long_text, None, None, None),
        (None, null_id_text, "xx", "web", -1),
        *[(4, duplicate_text, "en", None, len(duplicate_text))] * 2,
    ]


@pytest.fixture
def docs(spark, worded):
    return make_df(spark, EMPTY_TEXT_ROWS + worded, DOCUMENTS_SCHEMA).withColumn(
        "tags", create_map(lit("key"), "source")
    )


@pytest.mark.parametrize(
    ("stage", "wordless_left", "worded_left"),
    [
        (corpus_pipeline.keep_known_languages, 0, 4),
        (corpus_pipeline.drop_toxic, 4, 4),
        (corpus_pipeline.drop_near_duplicates, 4, 3),
        (corpus_pipeline.cut_repeated_passages, 4, 2),
    ],
)
def test_retained_rows_are_unchanged(
    spark, sample_dir, docs, worded, stage, wordless_left, worded_left
):
    result_df = stage(spark, docs, sample_dir)
    assert result_df.dtypes == docs.dtypes
    assert row_multiset(result_df, *COLUMNS) == Counter(
        EMPTY_TEXT_ROWS[:wordless_left] + worded[:worded_left]
    )


def test_packing_assigns_unique_positions_to_every_row(spark, sample_dir, docs, worded):
    pieces = corpus_pipeline.pack_sequences(spark, docs, sample_dir).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row[0] for row in EMPTY_TEXT_ROWS + worded
    )
    assert {row.length for row in pieces if row.doc_id in (1, 2)} == {1}
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces) > 30
