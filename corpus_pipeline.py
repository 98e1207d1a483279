"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of tables used for model training.
All stages but the last preserve their input columns, regardless of name. Empty input produces empty output. Text is
never truncated, and nulls in other columns do not cause a document to be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, struct, when

from foliomill.functions.columns import named
from foliomill.llm import jaccard, language, suffixes, toxicity
from foliomill.llm.queries import build_packing_layout
from foliomill.llm.runtime import stored
from foliomill.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4
MAX_TOXICITY = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no dominant known language, including those whose text is null or has no letters.

    The filter depends only on the text, so duplicate rows are all kept or all dropped.
    """
    model = language.train_language_model(read_table(spark, sf_dir, "documents"))
    return docs.filter(
        language.language_mixture("text", model)["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled ones. Null and empty texts are kept.

    The filter depends only on the text, so duplicate rows are all kept or all dropped.
    """
    model = toxicity.train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(toxicity.toxicity_score("text", model) < MAX_TOXICITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster: the one with the smallest ID (nulls last).

    Documents whose text is null or has no words are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents that are removed entirely.

    Duplicate rows count as separate occurrences. ``n_chars`` is recomputed for modified documents. All other rows
    pass through unchanged, including those with null or empty text.
    """
    # Replace the text with a null flag in the passthrough struct to avoid carrying it twice.
    passthrough = struct(*map(named, docs.columns)).withField("text", isnull("text"))
    cleaned = suffixes.remove_repeated_bytes(
        docs.select("doc_id", "text", passthrough.alias("row")), carry=["row"]
    )
    columns = {name: col("carried.row")[name] for name in docs.columns}
    is_modified = col("n_removed") > 0
    original_text = when(~columns["text"], col("kept").cast("string"))
    retained_docs = cleaned.filter(~is_modified | (col("n_removed") < col("n_bytes")))
    retained_docs = retained_docs.withColumn(
        "text",
        when(is_modified, suffixes.decode_valid_utf8(col("kept"))).otherwise(
            original_text
        ),
    )
    columns["text"] = col("text")
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    return retained_docs.select([value.alias(name) for name, value in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    Null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
