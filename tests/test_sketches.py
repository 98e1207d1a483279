"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, when

from foliomill.analytics.sketches import QUANTILES, find_frequent_codes
from foliomill.plans.portfolios import (
    approx_distinct_coverage,
    approx_heavy_codes,
    approx_weight_quantiles,
)
from foliomill.plans.shared_sql import PARSED, month_start_sql
from foliomill.session import using_settings
from foliomill.sources.tables import read_table
from tests.comparing import connect_duckdb


def assert_heavy_hitters(estimates_df, raw_df):
    exact_counts = dict(raw_df.dropna(subset=["cod"]).groupBy("cod").count().collect())
    total = sum(exact_counts.values())
    estimates = estimates_df.collect()
    assert {row.cod for row in estimates} >= {
        code for code, count in exact_counts.items() if count >= 0.002 * total
    }
    for code, estimate, total_rows in estimates:
        assert (
            exact_counts[code] >= 0.001 * total
            and abs(estimate - exact_counts[code]) <= 0.001 * total
            and total_rows == total
        )


def test_quantiles_are_observed_weights_within_half_percent_rank_error(
    spark, sample_dir
):
    sql = f"""SELECT {month_start_sql("data_particao")}, segment, list(weight ORDER BY weight)
              FROM ({PARSED}) WHERE weight IS NOT NULL GROUP BY ALL"""
    weights_by_group = {
        (month, segment): weights
        for month, segment, weights in connect_duckdb(sample_dir).sql(sql).fetchall()
    }
    estimates = approx_weight_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(weights_by_group)
    for row in estimates:
        weights = weights_by_group[row.month_start, row.segment]
        assert row.value_count == len(weights)
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(weights, row[name]) + 1,
                bisect_right(weights, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(weights)) <= 1 + 0.005 * len(weights)
                for rank in ranks
            )


def test_distinct_counts_from_daily_sketches_are_within_five_percent(spark, sample_dir):
    sql = """SELECT coalesce(month, 'ALL'), count(*), count(DISTINCT cod), count(DISTINCT index_code),
                    count(DISTINCT (cod, index_code))
             FROM (SELECT *, strftime(data_particao, '%Y-%m') AS month FROM raw_portfolio WHERE cod IS NOT NULL)
             GROUP BY ROLLUP (month)"""
    exact_counts = sorted(connect_duckdb(sample_dir).sql(sql).fetchall())
    for actual, expected in zip(
        sorted(approx_distinct_coverage(spark, sample_dir).collect()),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_finds_heavy_hitters_in_sample_data(spark, sample_dir):
    assert_heavy_hitters(
        approx_heavy_codes(spark, sample_dir),
        read_table(spark, sample_dir, "raw_portfolio"),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    code_col = (
        when(row_id < 610, "early")
        .when(row_id % 490 == 0, "")
        .when(row_id % 1100 == 1, "too rare")
        .when(row_id % 100 == 2, None)
        .when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
    )
    raw_df = spark.range(0, 300_000, 1, 3).select(code_col.alias("cod"))
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_heavy_hitters(find_frequent_codes(raw_df), raw_df)
