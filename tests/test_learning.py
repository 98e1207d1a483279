"""Tests for model quality on held-out data and for consistent predictions from saved models."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from foliomill.learning.abnormal_files import (
    compute_file_signals,
    train_anomaly_model,
    score_files,
)
from foliomill.learning.clusters import FEATURES, assign_clusters, train_cluster_model
from foliomill.learning.exits import train_exit_model, predict_exits
from foliomill.learning.segments import (
    HELD_OUT_CODES,
    train_segment_model,
    predict_segments,
)
from foliomill.learning.volume import train_volume_model, predict_next_volumes
from foliomill.sources.tables import read_table
from tests.building import (
    make_price_bar,
    make_date,
    member,
    make_portfolio_df,
    make_quotes_df,
)
from tests.comparing import assert_rows_equal, assert_results_equal

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


def test_segment_model_beats_majority_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    raw_df = read_table(spark, sample_dir, "raw_portfolio")
    model_dir = str(tmp_path / "model")
    result = train_segment_model(raw_df, model_dir)
    predictions = result.rows.toPandas()
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    accuracy = (test.predicted_segment == test.known_segment).mean()
    assert result.metrics["test_accuracy"] == pytest.approx(accuracy)
    assert (
        accuracy >= (test.known_segment == train.known_segment.mode()[0]).mean() + 0.3
    )
    assert set(predictions.predicted_segment) <= set(train.known_segment)
    assert_results_equal(
        predict_segments(raw_df, model_dir), result.rows.drop("data_split")
    )

    masked_segment = when(col("cod").rlike(HELD_OUT_CODES), "hidden").otherwise(
        col("segment")
    )
    masked_df = train_segment_model(
        raw_df.withColumn("segment", masked_segment), str(tmp_path / "blind")
    ).rows
    assert_results_equal(
        masked_df.select("cod", "predicted_segment"),
        result.rows.select("cod", "predicted_segment"),
    )


def test_exit_model_ranks_exiting_members_higher_in_test_months(
    spark, data_root, tmp_path
):
    raw_df = read_table(spark, str(data_root / "sf0.1"), "raw_portfolio")
    model_dir = str(tmp_path / "model")
    result = train_exit_model(raw_df, model_dir, MARCH)
    test_df = result.rows.where("data_split = 'test'")
    members = test_df.toPandas()
    positives = members.exited.sum()
    negatives = (~members.exited).sum()
    auc = (
        members.exit_probability.rank()[members.exited].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.65 and result.metrics["test_area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    predictions_df = predict_exits(
        raw_df.where(col("data_particao") < APRIL), model_dir
    )
    matched_df = predictions_df.join(
        test_df, ["index_code", "month_start", "cod"], "left_semi"
    )
    assert_results_equal(matched_df, test_df.select(matched_df.columns))


def test_exit_label_requires_index_rows_in_next_month(spark, tmp_path):
    february = [
        member("gone early", on=-5),
        member("stays", on=0),
        member("leaves", on=0),
    ]
    march = [member("leaves", on=20, hour=8), member("stays", on=20)]
    missing_march = [member("unknown", on=day, index="IY") for day in (0, 40)]
    labeled_df = train_exit_model(
        make_portfolio_df(spark, february + march + missing_march),
        str(tmp_path / "model"),
        MARCH,
    ).rows
    assert_rows_equal(
        labeled_df.select("cod", "exited"), [("stays", False), ("leaves", True)]
    )


def test_volume_model_beats_naive_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    bars_df = read_table(spark, sample_dir, "raw_quotes")
    model_dir = str(tmp_path / "model")
    result = train_volume_model(bars_df, model_dir, APRIL)
    forecasts = result.rows.toPandas()
    errors = {
        f"{method}_rmse": math.sqrt(
            ((forecasts[f"{method}_forecast"] - forecasts.log_volume) ** 2).mean()
        )
        for method in ("model", "naive")
    }
    assert (
        result.metrics == pytest.approx(errors)
        and errors["model_rmse"] <= 0.95 * errors["naive_rmse"]
    )

    first_forecasts_df = result.rows.where(col("data_particao") == APRIL).select(
        "cod", "model_forecast"
    )
    predictions_df = predict_next_volumes(
        bars_df.where(col("data_particao") < APRIL), model_dir
    ).drop("last_day")
    assert_results_equal(
        predictions_df.join(first_forecasts_df, "cod", "left_semi"), first_forecasts_df
    )


def test_volume_forecast_requires_five_prior_volumes(spark, tmp_path):
    volumes = [10.0, 10.0, 0.0, 10.0, 10.0, 20.0, 40.0]
    bars_df = make_quotes_df(
        spark,
        [
            make_price_bar("A", 1.0, on=day, voltot=volume)
            for day, volume in enumerate(volumes, 1)
        ],
    )
    forecasts_df = train_volume_model(bars_df, str(tmp_path / "model"), MARCH).rows
    assert_rows_equal(
        forecasts_df.drop("model_forecast"),
        [("A", make_date(7), math.log(40), math.log(20))],
    )


def test_clusters_explain_most_variance(spark, sample_dir, tmp_path):
    bars_df = read_table(spark, sample_dir, "raw_quotes")
    result = train_cluster_model(bars_df, str(tmp_path))
    securities = result.rows.toPandas()
    features = securities[list(FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(securities.cluster_id).transform(
        "mean"
    )
    assert set(securities.cluster_id) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.35 * (standardized**2).to_numpy().sum()
    assert_results_equal(assign_clusters(bars_df, str(tmp_path)), result.rows)


@pytest.mark.parametrize("volumes", [[5.0], [5.0] * 3, [5.0] * 40 + [6.0, 7.0, 1e6]])
def test_cluster_count_matches_distinct_point_count(spark, tmp_path, volumes):
    bars = [
        make_price_bar(str(cod), 1.0, on=day, voltot=volume)
        for cod, volume in enumerate(volumes)
        for day in range(20)
    ]
    securities = train_cluster_model(
        make_quotes_df(spark, bars), str(tmp_path)
    ).rows.toPandas()
    assert len(securities) == len(volumes) and securities.cluster_id.nunique() == len(
        set(volumes)
    )


def test_turnover_is_minimum_over_two_previous_portfolios(spark):
    codes_by_file = {
        (1, 9): "AB",
        (2, 8): "XY",
        (2, 9): "AC",
        (5, 9): "AB",
        (6, 9): "XYZ",
    }
    rows = [
        member(cod, "50", on=day, hour=hour)
        for (day, hour), codes in codes_by_file.items()
        for cod in codes
    ]
    turnovers = (
        compute_file_signals(make_portfolio_df(spark, rows))
        .orderBy("data_processamento")
        .toPandas()
        .turnover
    )
    assert turnovers.equals(pd.Series([None, 100.0, 50.0, 0.0, 125.0]))


def test_anomaly_model_flags_only_abnormal_files(spark, tmp_path):
    # Synthetic anomalies: a truncated file, one with duplicate rows and one with all members replaced.
    baseline_codes = "ABCDEFGHIJ"
    codes_by_day = dict.fromkeys(range(1, 31), baseline_codes) | {
        10: baseline_codes[:4],
        15: baseline_codes * 2,
        20: "KLMNOPQRST",
    }
    raw_df = make_portfolio_df(
        spark,
        [
            member(cod, "10", on=day)
            for day, codes in codes_by_day.items()
            for cod in codes
        ],
    )
    result = train_anomaly_model(raw_df, str(tmp_path / "model"))
    assert_rows_equal(
        result.rows.where("is_abnormal").select("data_particao", "reasons"),
        [
            (make_date(10), "low_row_count,low_weight_total,high_turnover"),
            (
                make_date(15),
                "high_row_count,high_weight_total,high_top_weight,high_turnover",
            ),
            (make_date(20), "high_turnover"),
        ],
    )
    unseen_indices_df = make_portfolio_df(
        spark, [member("A", "100", index="SOUND"), member("A", "40", index="SHORT")]
    )
    scored_df = score_files(unseen_indices_df, str(tmp_path / "model")).select(
        "index_code", "reasons"
    )
    assert_rows_equal(scored_df, [("SOUND", ""), ("SHORT", "low_weight_total")])


def test_anomaly_model_uses_short_history_for_all_signals(spark, tmp_path):
    # Synthetic anomaly: every row in the last of five files is duplicated.
    raw_df = make_portfolio_df(
        spark,
        [member(cod, "25", on=day) for day in (1, 2, 3, 4, 5, 5) for cod in "ABCD"],
    )
    flagged_df = train_anomaly_model(raw_df, str(tmp_path / "model")).rows.where(
        "is_abnormal"
    )
    reasons = "high_row_count,high_weight_total,high_top_weight,high_turnover"
    assert_rows_equal(
        flagged_df.select("data_particao", "files_seen", "reasons"),
        [(make_date(5), 5, reasons)],
    )


def test_segment_model_uses_less_frequent_asset_names(spark, tmp_path):
    labeled = [
        member("X1", asset="BANCO UM", segment="Banks"),
        member("X2", asset="MINÉRIO UM", segment="Mining"),
    ]
    names_by_code = {
        "Y1": ["ZZ", "ZZ", "zz banco"],
        "Y2": ["ZZ", "ZZ", "ZZ Minerio", None],
    }
    unlabeled = [
        member(cod, asset=name, segment=None)
        for cod in names_by_code
        for name in names_by_code[cod]
    ]
    predictions_df = train_segment_model(
        make_portfolio_df(spark, labeled + unlabeled), str(tmp_path / "model")
    ).rows
    assert_rows_equal(
        predictions_df.where("cod > 'Y'").select("cod", "predicted_segment"),
        [("Y1", "Banks"), ("Y2", "Mining")],
    )


def test_cluster_features_are_median_abs_log_return_and_mean_log_volume(
    spark, tmp_path
):
    # The price doubles ten times, then falls to 1/8 ten times: the middle two absolute log returns are ln 2 and ln 8.
    closes = [2.0**power for power in (*range(11), *range(7, -21, -3))]
    bars = [
        make_price_bar("A", close, on=day, voltot=math.e**day)
        for day, close in enumerate(closes)
    ]
    bars += [
        make_price_bar("A", 99.0, on=4, hour=9),
        make_price_bar("A", 99.0, on=30, voltot=0.0),
    ]
    bars += [make_price_bar("too short", 1.0, on=day) for day in range(19)]
    clusters_df = train_cluster_model(make_quotes_df(spark, bars), str(tmp_path)).rows
    assert_rows_equal(clusters_df.drop("cluster_id"), [("A", math.log(4), 10.0)])
