"""Queries that train a model, save it and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliomill.learning.abnormal_files import train_anomaly_model
from foliomill.learning.clusters import train_cluster_model
from foliomill.learning.exits import train_exit_model
from foliomill.learning.segments import train_segment_model
from foliomill.learning.volume import train_volume_model
from foliomill.sources.tables import read_table
from foliomill.workspace import new_scratch_path


def predict_missing_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for every ticker from company names, including tickers with no sector in the source."""
    return train_segment_model(
        read_table(spark, data_dir, "raw_portfolio"),
        new_scratch_path(spark, "sector_model"),
    ).rows


def predict_index_exits(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 3, 1)
) -> DataFrame:
    """Return each month-end constituent's probability of removal by the next month end, with the actual outcome."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    return train_exit_model(
        raw_df, new_scratch_path(spark, "exit_model"), test_from
    ).rows


def forecast_volume(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 4, 1)
) -> DataFrame:
    """Return each security's trading volume forecasts, with the actual volume and a naive baseline."""
    quotes_df = read_table(spark, data_dir, "raw_quotes")
    return train_volume_model(
        quotes_df, new_scratch_path(spark, "volume_model"), test_from
    ).rows


def cluster_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group securities into four clusters by price movement and liquidity."""
    return train_cluster_model(
        read_table(spark, data_dir, "raw_quotes"), new_scratch_path(spark, "clusters")
    ).rows


def detect_abnormal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each landed file version, relative to typical files for its index."""
    raw_df = read_table(spark, data_dir, "raw_portfolio")
    return train_anomaly_model(raw_df, new_scratch_path(spark, "file_profiles")).rows
