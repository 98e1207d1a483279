"""Tests for tiled top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col

from foliomill.llm import top_k
from foliomill.llm.top_k import quantise, top_k_search
from tests.llm.corpora import row_multiset, make_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], k: int) -> Counter:
    valid_rows = [
        (i, v)
        for i, v in rows
        if None not in (i, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors = [(i, tuple(math.floor(256 * x) for x in v)) for i, v in valid_rows]
    hits = Counter()
    for query_id, query_vector in {(i, v) for i, v in vectors if i % 10 == 0}:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query_vector, v, strict=False)), i)
            for i, v in vectors
            if i != query_id
        )
        hits.update(
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(candidates[:k], 1)
        )
    return hits


def search(spark, rows: list[tuple], k: int, **search_options: int) -> Counter:
    vectors_df = quantise(make_df(spark, rows, SCHEMA))
    return row_multiset(
        top_k_search(
            vectors_df.filter(col("vec_id") % 10 == 0), vectors_df, k, **search_options
        )
    )


def test_multi_level_tile_merge_handles_ties_and_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (i, [rng.choice([-0.5, -0.001, 0.0, 0.3]) for _ in range(4)])
        for i in range(-20, 200)
    ]
    rows += [
        (300, None),
        (301, [1.0, None]),
        (310, [math.nan]),
        (311, [math.inf]),
        (None, [9.0]),
        (320, []),
    ]
    rows += [(330, [2.0, 2.0]), (330, [2.0, 2.0]), (330, [-1.0]), (331, [0.1] * 3000)]
    assert search(
        spark, rows, 5, block_rows=10, shard_rows=30, fan_in=3
    ) == brute_force_top_k(rows, 5)


def test_shards_with_multiple_matrix_products_match_full_sort(spark):
    matrix = np.random.default_rng(0).integers(-3, 4, (40_000, 6))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "vector": list(matrix)})
    )
    expected = Counter()
    for query_id in range(0, len(matrix), 250):
        scores = matrix @ matrix[query_id]
        top_ids = [
            i for i in np.argsort(-scores, kind="stable")[:8].tolist() if i != query_id
        ][:7]
        expected.update(
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        )
    assert (
        row_multiset(
            top_k_search(vectors_df.filter(col("vec_id") % 250 == 0), vectors_df, 7)
        )
        == expected
    )


@pytest.mark.parametrize("edge", [2**7, 2**12, 2**15, 2**31])
def test_scores_are_exact_for_components_at_dtype_boundaries(spark, edge):
    rows = [
        (0, [edge, 1]),
        (1, [edge, 1]),
        (2, [edge, 2]),
        (3, [edge - 1, 0]),
        (10, [-edge, 1]),
        (11, [-edge - 1, 3]),
    ]
    rows = [(i, [x / 256 for x in vector]) for i, vector in rows]
    assert search(spark, rows, 5) == brute_force_top_k(rows, 5)


def test_high_dimensional_vectors_use_more_partitions(spark):
    vectors_df = spark.range(10_000).select(
        array_repeat(col("id"), 4096).alias("vector")
    )
    assert top_k._get_partition_count(vectors_df, max_rows=10_000) == 10


def test_scores_beyond_double_precision_are_exact_with_fewer_than_k_candidates(spark):
    rows = [(0, [2.0**22, 1 / 256]), (1, [2.0**22, 1 / 256]), (2, [2.0**22, 2 / 256])]
    assert search(spark, rows, 5) == Counter(
        [(0, 1, 2, 2**60 + 2), (0, 2, 1, 2**60 + 1)]
    )


def test_overflowing_scores_are_clamped_to_long_range(spark):
    rows = [(0, [1e30]), (1, [1e30]), (2, [-1e30])]
    assert search(spark, rows, 5) == Counter(
        [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]
    )


def test_returns_no_rows_without_candidates(spark):
    assert search(spark, [], 5) == search(spark, [(0, [1.0])], 5) == Counter()
