"""Named queries: functions of ``(spark, data_dir)`` that apply one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha1, sha2, size

from foliomill.llm import (
    byte_bpe,
    jaccard,
    language,
    packing,
    substrings,
    suffixes,
    top_k,
    toxicity,
    warc,
)
from foliomill.llm.vocabulary import vocabulary_path
from foliomill.sources.tables import read_table
from foliomill.workspace import new_scratch_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the 20% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using a Jaccard threshold of 0.8 on five-word shingle sets."""
    return jaccard.find_jaccard_components(read_table(spark, data_dir, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Assign each document piece a position in a 2048-token sequence, replacing its token ids with a checksum."""
    pieces = packing.tokenize_into_pieces(docs, vocabulary_path(WORD_TOKENIZER))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`build_packing_layout` to all documents."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by quantised inner product for each embedding whose id is divisible by 50."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages of 13 or more words that occur in an earlier document."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.encode_documents(
        docs, vocabulary_path(BYTE_RANKS), round_trip=True
    ).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the index, and return record and payload metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(pages, archive_dir)
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_records(pages, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url", "refers_to_url")
    )
    return warc.resolve_revisits(records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing substrings of 200 or more bytes that repeat anywhere in the corpus."""
    return suffixes.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
