"""Tests for the named queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foliomill.llm import queries, queries_sql
from foliomill.llm.runtime import stored
from tests.comparing import assert_results_equal, connect_duckdb
from tests.llm.corpora import row_multiset, make_df
from tests.llm.test_suffixes import by_all_windows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
REFERENCE_SQL = {
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS,
    queries.exact_top_k: queries_sql.NEAREST_VECTORS,
    queries.substring_dedup: queries_sql.WORDS_WITHOUT_EARLIER_PASSAGES,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
}


def sample(data_dir, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def most_common_clean_words(data_dir) -> list[str]:
    """Return the most frequent words in English documents labelled non-toxic."""
    clean_docs = (
        sample(data_dir, "documents")
        .merge(sample(data_dir, "labels"))
        .query("lang == 'en' and toxic == 0")
    )
    return [
        word
        for word, _ in Counter(" ".join(clean_docs.text).split()).most_common(300)
        if word.isalpha()
    ]


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = (
        queries.language_id(spark, sample_dir)
        .drop("languages")
        .toPandas()
        .merge(sample(sample_dir, "documents"))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99 and predictions.score.between(0, 1).all()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    predictions = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .toPandas()
        .merge(sample(data_dir, "labels"))
    )
    positive_rates = predictions.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_results_equal(
        query(spark, sample_dir),
        connect_duckdb(sample_dir).sql(REFERENCE_SQL[query]).to_arrow_table(),
    )


def test_suffix_dedup_matches_brute_force_on_sample(spark, data_root):
    docs = sample(data_root / "sf0.001", "documents")
    removals = by_all_windows(list(zip(docs.doc_id, docs.text, strict=True)), 200)
    expected = Counter(
        (*fields, hashlib.sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in removals
    )
    assert (
        row_multiset(queries.suffix_dedup(spark, str(data_root / "sf0.001")))
        == expected
    )


def test_each_stage_removes_only_expected_content(spark, sample_dir):
    # Synthetic documents: common sample words in random order, plus insults covered by the training labels.
    words = most_common_clean_words(sample_dir)
    text_a, text_b, text_c, text_d, passage = (
        " ".join(random.Random(seed).choices(words, k=150)) for seed in range(5)
    )
    texts = {
        1: text_a,
        2: text_a,
        3: f"{text_a} indeed",
        4: f"{text_b} é{passage}",
        5: f"{text_c} ©{passage}",
        6: f"{text_b[:100]} idiot moron stupid scum",
        7: None,
        8: "123 !!!",
        9: passage,
        None: text_d,
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df, ids_by_stage = make_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stored(
            stage(spark, docs_df, sample_dir), name
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 9],
        [0, 1, 1, 2, 3, 4, 5, 9],
        [0, 1, 4, 5, 9],
        [0, 1, 4, 5],
    ]
    expected_texts = [text_a, f"{text_b} ", f"{text_c} ", text_d]
    assert row_multiset(docs_df, "text", "n_chars", "source") == Counter(
        (text, len(text), "web") for text in expected_texts
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert row_multiset(packed_df, "doc_id", "sequence_id") == Counter(
        (doc_id, 0) for doc_id in (1, 4, 5, None)
    )


@pytest.fixture
def empty_tables(spark, tmp_path) -> str:
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_pipeline_runs_on_empty_tables(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).count() == 0
