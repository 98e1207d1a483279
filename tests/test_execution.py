"""Tests for job execution: scans, shuffles and the shared checkpoint folder."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from foliomill import refine
from foliomill.jobs.security_history import SecurityHistory
from foliomill.operators.refine import refine_days
from foliomill.plans import notifications, portfolios, prices, quality
from foliomill.session import using_settings
from foliomill.sources.tables import read_table
from foliomill.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint_dataframe,
    get_shared_folder,
)
from tests.comparing import plan_of


def test_refine_prunes_columns_and_aggregates_before_shuffle(spark, sample_dir):
    plan = plan_of(refine(read_table(spark, sample_dir, "raw_portfolio")))
    assert re.search(
        r"FileScan parquet \[cod,asset,type,segment,part,theoricalqty\]", plan
    )
    assert (
        "partial_sum" in plan.rsplit("Exchange", 1)[1]
        and "Sort" not in plan.rsplit("Exchange", 1)[1]
    )


def test_refine_days_shuffles_once_without_sorting(spark, sample_dir):
    plan = plan_of(refine_days(read_table(spark, sample_dir, "raw_portfolio")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Sort" not in plan


@pytest.mark.parametrize(
    ("segments", "is_sorted"),
    [
        ([None, "😀".encode(), "\uffee".encode()], False),
        ([b"b", b"", b"B"], False),
        ([None], False),
        ([b"%d" % i for i in range(1, 600)], True),
        ([b"b", b"a" * 5000], True),
        ([b"b", b"a\xff"], True),
    ],
)
def test_refine_days_keeps_min_segment_with_or_without_sort_fallback(
    spark, segments, is_sorted
):
    # Synthetic segments, one of which is deliberately invalid UTF-8.
    raw_df = spark.createDataFrame(
        [(segment,) for segment in segments], "segment binary"
    ).selectExpr(
        "'A' AS cod",
        "'a' AS asset",
        "'ON' AS type",
        "string(segment)",
        "1 AS part",
        "current_date AS data_particao",
    )
    refined_df = refine_days(raw_df)
    min_segment = min(
        (segment for segment in segments if segment is not None), default=None
    )
    assert refined_df.selectExpr(
        "binary(segmento)", "quantidade_registros"
    ).collect() == [(min_segment, len(segments))]
    assert ("Sort" in plan_of(refined_df)) == is_sorted


def test_price_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "GreaterThan(prcfchmt,0.0)" in plan_of(
        prices.daily_returns(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        portfolios.capped_weights,
        portfolios.index_concentration,
        portfolios.membership_changes,
        portfolios.membership_spells,
        portfolios.portfolio_turnover,
        portfolios.weight_trend,
        quality.check_weight_totals,
    ],
)
def test_per_index_queries_shuffle_once(spark, sample_dir, query):
    assert plan_of(query(spark, sample_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [notifications.dispatch_notifications, quality.landing_metrics]
)
def test_parsing_many_input_splits_avoids_shuffles_and_python_udfs(
    spark, sample_dir, query
):
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        plan = plan_of(query(spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_checkpoint_writes_to_shared_folder(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    df = checkpoint_dataframe(spark.range(3))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3


def test_shared_folder_setting_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)


def test_jobs_leave_session_config_unchanged(spark, hostile_dir, tmp_path):
    original_conf = spark.conf.getAll
    history = SecurityHistory(spark, str(tmp_path))
    history.merge(read_table(spark, hostile_dir, "raw_portfolio"))
    assert history.read().count() and spark.conf.getAll == original_conf
