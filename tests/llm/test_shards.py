"""Tests for shard balancing and corpus-wide hash counts, with direct and multi-level shuffles to buckets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from foliomill.llm import shards
from foliomill.llm.texts import TextBuffer
from tests.comparing import plan_of
from tests.llm.corpora import row_multiset, make_df, random_text


@pytest.mark.parametrize(("fan_out_bits", "relay_levels"), [(10, 0), (2, 2)])
def test_returns_global_count_and_first_document_for_each_word(
    spark, monkeypatch, fan_out_bits, relay_levels
):
    monkeypatch.setattr(shards, "_BUCKET_KEYS", 1000)
    monkeypatch.setattr(shards, "_FAN_OUT_BITS", fan_out_bits)
    rows = [
        (doc_id, f"everywhere {random_text(random.Random(doc_id), 30)}")
        for doc_id in range(-10, 90)
    ]

    def hash_words(shard):
        words = TextBuffer.of(shard["text"]).words()
        return words.hashes(), np.repeat(shard["doc_id"].to_numpy(), words.counts)

    def get_word_stats(shard, repeats):
        hashes, doc_ids = hash_words(shard)
        totals, first_doc_ids = repeats.look_up(hashes)
        return pa.table(
            {
                "doc_id": doc_ids,
                "total": totals,
                "first": np.where(totals > 1, first_doc_ids, doc_ids),
            }
        )

    counted_shards = shards.Shards(make_df(spark, rows), shard_bytes=1000).count(
        hash_words, 1
    )
    stats_df = counted_shards.apply(
        get_word_stats, "doc_id long, total long, first long", details=1
    )
    occurrences = [(doc_id, word) for doc_id, text in rows for word in text.split()]
    totals = Counter(word for _, word in occurrences)
    first_doc_ids = {word: doc_id for doc_id, word in reversed(occurrences)}
    assert plan_of(stats_df).count("FlatMapCoGroupsInArrow") == 1 + relay_levels
    assert row_multiset(stats_df) == Counter(
        (doc_id, totals[word], first_doc_ids[word]) for doc_id, word in occurrences
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_duplicates_are_balanced_across_shards_without_row_loss(spark, doc_id):
    rows = [(i, random_text(random.Random(i), 10)) for i in range(100)]
    rows += [(doc_id, rows[0][1])] * 1001
    docs_df = make_df(spark, rows).withColumn(
        "tags", create_map(lit("kind"), lit("web"))
    )
    sharded_df = shards.Shards(docs_df, shard_bytes=5000, carry=["shard", "tags"]).rows
    assert row_multiset(sharded_df, "doc_id", "text", "carried.tags.kind") == Counter(
        (i, text.encode(), "web") for i, text in rows
    )
    shard_sizes = row_multiset(sharded_df, "shard")
    assert len(shard_sizes) > 20 and max(shard_sizes.values()) < 1.5 * len(rows) / len(
        shard_sizes
    )
    resharded_df = shards.Shards(
        docs_df.repartition(5), shard_bytes=5000, carry=["shard", "tags"]
    ).rows
    assert row_multiset(resharded_df, "doc_id", "shard") == row_multiset(
        sharded_df, "doc_id", "shard"
    )
