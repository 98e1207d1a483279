"""Logistic regression model that predicts which constituents will leave an index by the end of next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from foliomill.analytics.portfolios import (
    get_period_end_rows,
    deduplicate_codes,
    apply_per_index,
)
from foliomill.functions.numbers import finite_or_null, is_finite_positive
from foliomill.functions.times import month_start
from foliomill.learning.outcome import (
    TrainingResult,
    report_training_result,
    save_and_reload,
)
from foliomill.operators.skew import GroupOperations
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN
from foliomill.workspace import checkpoint_dataframe, checkpoint_with_metrics

INDEX_MONTH_KEYS = ["index_code", "month_start"]
_REGULAR_CODE = r"\A[A-Z0-9]+\z"


def train_exit_model(
    raw_df: DataFrame, model_dir: str, test_from: date
) -> TrainingResult:
    """Train on months before ``test_from`` and predict an exit probability for each labelled month-end constituent.

    The model is saved to ``model_dir``, and ROC AUC is evaluated on the remaining months.
    If the training set is empty, every probability defaults to 0.5.
    """
    is_test = col("month_start") >= test_from
    split_and_label = {
        "data_split": when(is_test, "test").otherwise("train"),
        "label": col("exited").cast("double"),
    }
    labelled_df = (
        _build_month_end_examples(raw_df)
        .dropna(subset=["exited"])
        .withColumns(split_and_label)
    )
    examples, [train_count, test_count] = checkpoint_with_metrics(
        labelled_df, count_if(~is_test), count_if(is_test)
    )
    train_df = examples.filter(~is_test)
    if not train_count:
        scored_df = examples.withColumn("exit_probability", lit(0.5))
    else:
        model = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=30, tol=1e-4
        ).fit(train_df)
        scored_df = _score(save_and_reload(model, model_dir), examples)

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="exit_probability")
    roc_auc = evaluator.evaluate(scored_df.filter(is_test)) if test_count else None
    predictions = scored_df.select(
        *INDEX_MONTH_KEYS, "cod", "exited", "data_split", "exit_probability"
    )
    return report_training_result(
        "exit model", predictions, {"test_area_under_roc": roc_auc}
    )


def predict_exits(raw_df: DataFrame, model_dir: str) -> DataFrame:
    """Score all month-end constituents with a saved model, including those with no next-month data yet."""
    scored_df = _score(
        LogisticRegressionModel.load(model_dir), _build_month_end_examples(raw_df)
    )
    return scored_df.select(*INDEX_MONTH_KEYS, "cod", "exit_probability")


def _score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).withColumn(
        "exit_probability", vector_to_array("probability")[1]
    )


def _build_month_end_examples(raw_df: DataFrame) -> DataFrame:
    """Build ``features`` and the ``exited`` label for the constituents in each index's last file of each month."""
    month_end_df = get_period_end_rows(
        raw_df.select("*", month_start(PARTITION_DATE_COLUMN)), "month_start"
    )
    weight = when(is_finite_positive(col("weight")), col("weight")).alias("weight")
    constituents = checkpoint_dataframe(
        deduplicate_codes(month_end_df, INDEX_MONTH_KEYS).select(
            *INDEX_MONTH_KEYS, "cod", weight
        )
    )
    return apply_per_index(
        constituents,
        lambda df, groups: _with_features(_with_exit_label(df, groups), groups),
    )


def _with_exit_label(constituents: DataFrame, groups: GroupOperations) -> DataFrame:
    """Add the ``exited`` label. It is null unless the index has rows in the next month, even rows with a null code."""
    next_month = add_months("month_start", 1)
    next_held_month = lead("month_start").over(
        Window.partitionBy("index_code", "cod").orderBy("month_start")
    )
    exited = when(
        col("next_date") == next_month, ~next_held_month.eqNullSafe(next_month)
    )
    with_calendar_df = groups.with_calendar(constituents, ["index_code"], "month_start")
    return with_calendar_df.select(
        *constituents.columns, exited.alias("exited")
    ).dropna(subset=["cod"])


def _with_features(constituents: DataFrame, groups: GroupOperations) -> DataFrame:
    """Add a feature vector, based mainly on each constituent's relative weight in its month-end portfolio."""
    weight = col("weight")
    portfolio_stats = {
        "size": count("*"),
        "lightest": F.min(weight),
        "centre": avg(log(weight)),
        "spread": stddev_pop(log(weight)),
    }
    features = [
        try_divide(log(weight) - col("centre"), col("spread")),
        log(weight / col("lightest")),
        weight == col("lightest"),
        weight.isNull(),
        log("size"),
        ~col("cod").rlike(_REGULAR_CODE),
    ]
    imputed_features = [
        coalesce(finite_or_null(feature.cast("double")), lit(0.0))
        for feature in features
    ]
    with_stats_df = groups.with_aggregates(
        constituents, INDEX_MONTH_KEYS, portfolio_stats
    )
    return with_stats_df.select(
        *constituents.columns,
        array_to_vector(array(*imputed_features)).alias("features"),
    )
