"""Training job outputs: the saved model, scored rows and evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

SavedModel = TypeVar("SavedModel", bound=MLWritable)


@dataclass(frozen=True)
class TrainingResult:
    """Scored rows and their evaluation metrics. A metric is None if there was no data to evaluate it on."""

    rows: DataFrame
    metrics: dict[str, float | None]


def save_and_reload(model: SavedModel, model_dir: str) -> SavedModel:
    """Save a fitted model and return the reloaded copy.

    A newly fitted model's training summary references the SparkSession, which can break task serialisation.
    """
    model.save(model_dir)
    return type(model).load(model_dir)


def report_training_result(
    model_name: str, scored_df: DataFrame, metrics: dict[str, float | None]
) -> TrainingResult:
    """Log a model's metrics and return them with the scored rows."""
    logger.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return TrainingResult(scored_df, metrics)
