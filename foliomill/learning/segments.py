"""Naive Bayes classifier that predicts a security's sector from the words in its company name."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
    xxhash64,
)

from foliomill.learning.outcome import TrainingResult, report_training_result
from foliomill.operators.groups import get_mode_per_key
from foliomill.workspace import checkpoint_with_metrics

HELD_OUT_CODES = "^[A-E]"
WORD_BUCKETS = 2**16
# Words are hashed to IDs below this limit, which bounds the row size regardless of how many names a code has.
_WORD_NUMBERS = 2**20


def train_segment_model(
    raw_df: DataFrame,
    model_dir: str,
    holdout_pattern: str = HELD_OUT_CODES,
    num_features: int = WORD_BUCKETS,
) -> TrainingResult:
    """Train on labelled codes that do not match ``holdout_pattern`` and predict the sector of every code.

    The words from all of a code's company names are hashed into ``num_features`` features.
    The model is saved to ``model_dir``, and accuracy is evaluated on the held-out codes.
    """
    split = when(isnull("known_segment"), "unlabelled").when(
        col("cod").rlike(holdout_pattern), "test"
    )
    split_df = _build_code_examples(raw_df).withColumn(
        "data_split", split.otherwise("train")
    )
    is_training = col("data_split") == "train"
    examples, [train_count] = checkpoint_with_metrics(split_df, count_if(is_training))
    if not train_count:
        scored_df = examples.withColumn("predicted_segment", lit(None).cast("string"))
    else:
        model = _fit(examples.filter(is_training), num_features)
        model.save(model_dir)
        scored_df = model.transform(examples)

    predictions = scored_df.select(
        "cod", "known_segment", "data_split", "predicted_segment"
    )
    is_correct = (col("known_segment") == col("predicted_segment")).cast("int")
    accuracy = (
        predictions.filter(col("data_split") == "test").agg(avg(is_correct)).first()[0]
    )
    return report_training_result(
        "sector model", predictions, {"test_accuracy": accuracy}
    )


def predict_segments(raw_df: DataFrame, model_dir: str) -> DataFrame:
    """Predict the sector of each code in ``raw_df`` with a saved model."""
    scored_df = PipelineModel.load(model_dir).transform(_build_code_examples(raw_df))
    return scored_df.select("cod", "known_segment", "predicted_segment")


def _words(name: Column) -> Column:
    """Tokenise a name into lowercase words with accents removed."""
    normalised = translate(lower(name), "áàâãéêíóôõúüç", "aaaaeeiooouuc")
    return regexp_extract_all(
        regexp_replace(normalised, r"\p{M}", ""), lit(r"[\p{L}\p{N}]+"), 0
    )


def _build_code_examples(raw_df: DataFrame) -> DataFrame:
    """Return one row per code with its most frequent segment and the hashed words from all of its names."""
    valid_df = raw_df.filter(isnotnull("cod"))
    segments = get_mode_per_key(
        valid_df.filter(col("segment") != ""), ["cod"], ["segment"]
    )
    names = valid_df.select("cod", "asset").distinct()
    words = names.select("cod", explode_outer(_words(col("asset"))).alias("word"))
    word_id = when(isnotnull("word"), pmod(xxhash64("word"), lit(_WORD_NUMBERS)))
    examples = (
        words.groupBy("cod")
        .agg(collect_set(word_id).alias("words"))
        .join(segments, "cod", "left")
    )
    return examples.select("cod", col("segment").alias("known_segment"), "words")


def _fit(train_df: DataFrame, num_features: int) -> PipelineModel:
    label_indexer = StringIndexer(inputCol="known_segment", outputCol="label").fit(
        train_df
    )
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_segment",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))
