"""Next-day trading volume forecasts from a single linear regression model shared by all securities."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    isnotnull,
    isnull,
    lead,
    log,
    row_number,
    sqrt,
    when,
)

from foliomill.analytics.prices import get_daily_bars, security_window
from foliomill.learning.outcome import (
    TrainingResult,
    report_training_result,
    save_and_reload,
)
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN
from foliomill.workspace import checkpoint_with_metrics

MIN_HISTORY = 5


def train_volume_model(
    quotes: DataFrame, model_dir: str, test_from: date
) -> TrainingResult:
    """Train on days before ``test_from`` and forecast log volumes from that date onwards.

    The model is saved to ``model_dir``. Its RMSE is reported alongside that of a naive previous-volume baseline.
    If the training set is empty, the forecast falls back to the security's expanding mean.
    """
    window = security_window()
    examples = _build_volume_features(quotes).select(
        "cod",
        lead(PARTITION_DATE_COLUMN).over(window).alias(PARTITION_DATE_COLUMN),
        lead("log_volume").over(window).alias("log_volume"),
        col("log_volume").alias("naive_forecast"),
        "level",
        "features",
    )
    is_training = col(PARTITION_DATE_COLUMN) < test_from
    examples, [train_count] = checkpoint_with_metrics(
        examples.dropna(subset=["log_volume", "level"]), count_if(is_training)
    )
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if not train_count:
        scored_df = test_df.withColumn("model_forecast", col("level"))
    else:
        labelled_df = train_df.withColumn("label", col("log_volume") - col("level"))
        model = LinearRegression(solver="normal", regParam=1e-3).fit(labelled_df)
        scored_df = _score(save_and_reload(model, model_dir), test_df)

    def compute_rmse(forecast_column: str) -> Column:
        return sqrt(avg((col(forecast_column) - col("log_volume")) ** 2))

    predictions = scored_df.select(
        "cod", PARTITION_DATE_COLUMN, "log_volume", "naive_forecast", "model_forecast"
    )
    metrics_df = predictions.agg(
        compute_rmse("model_forecast").alias("model_rmse"),
        compute_rmse("naive_forecast").alias("naive_rmse"),
    )
    return report_training_result(
        "volume model", predictions, metrics_df.first().asDict()
    )


def predict_next_volumes(quotes: DataFrame, model_dir: str) -> DataFrame:
    """Use a saved model to forecast each security's log volume for the trading day after its latest observation."""
    features_df = _build_volume_features(quotes).withColumn(
        "next_day", lead(PARTITION_DATE_COLUMN).over(security_window())
    )
    latest_df = features_df.filter(isnull("next_day") & isnotnull("level"))
    scored_df = _score(LinearRegressionModel.load(model_dir), latest_df)
    return scored_df.select(
        "cod", col(PARTITION_DATE_COLUMN).alias("last_day"), "model_forecast"
    )


def _score(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).withColumn(
        "model_forecast", col("level") + col("prediction")
    )


def _build_volume_features(quotes: DataFrame) -> DataFrame:
    """Build end-of-day features: the expanding mean log volume (``level``) and moving-average deviations from it.

    ``level`` is null until there are ``MIN_HISTORY`` days. Deviations let high- and low-volume securities share a model.
    """
    window = security_window()
    expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)
    level = avg("log_volume").over(expanding_window)
    deviations = [
        avg("log_volume").over(window.rowsBetween(1 - days, 0)) - level
        for days in (1, 2, 5, 20)
    ]
    volumes = get_daily_bars(quotes, ["voltot"]).select(
        "cod", PARTITION_DATE_COLUMN, log("voltot").alias("log_volume")
    )
    return volumes.withColumns(
        {
            "level": when(row_number().over(window) >= MIN_HISTORY, level),
            "features": array_to_vector(array(*deviations)),
        }
    )
