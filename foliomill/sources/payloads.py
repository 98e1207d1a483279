"""Parse fetched JSON payloads, classify fetch outcomes and extract raw rows."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    lit,
    lower,
    map_contains_key,
    map_keys,
    posexplode,
    replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from foliomill.functions.columns import evaluate_once, named, quoted, unpack_struct
from foliomill.functions.json_text import parse_object, quote_fractions
from foliomill.functions.numbers import parse_plain_number
from foliomill.functions.object_keys import RAW_PREFIX, RAW_SUFFIX
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN, FETCHED_AT_COLUMN

# Fields ingested as doubles in any feed. All other fields are ingested as strings.
NUMERIC_FIELDS = ("prcAbert", "prcFchmt", "prcMax", "prcMin", "voltot")

# Metadata added in the raw zone: the file's object key and the time that file version was written.
STORAGE_METADATA_COLUMNS = ("source_key", "arrived_at")

DEFAULT_MAX_FIELDS = 1000
SUCCESS_OUTCOMES = ("ok", "empty")
NO_FIELDS_SCHEMA = "struct<>"
ALL_FIELDS_SCHEMA = "map<string,string>"


@dataclass(frozen=True)
class Feed:
    """A payload type and the result fields to ingest. Column names are the lowercased field names."""

    name: str
    fields: tuple[str, ...]

    def landed_schema(self) -> StructType:
        """Return the output schema of :func:`extract_raw_rows`."""
        ddl = [
            f"{quoted(field.lower())} {'double' if field in NUMERIC_FIELDS else 'string'}"
            for field in self.fields
        ]
        source_ddl = "fetch_id bigint, result_index int, index_code string"
        return StructType.fromDDL(
            ", ".join(
                [
                    source_ddl,
                    *ddl,
                    "data_processamento timestamp_ntz, data_particao date",
                ]
            )
        )

    def stored_schema(self) -> StructType:
        """Return the raw zone schema: the landed schema plus the columns added by :func:`with_storage_metadata`."""
        return (
            self.landed_schema()
            .add("source_key", "string")
            .add("arrived_at", "timestamp_ntz")
        )


PORTFOLIO_FEED = Feed(
    "portfolio", ("cod", "asset", "type", "segment", "part", "theoricalQty")
)
QUOTE_FEED = Feed("quote", ("cod", "asset", "type", *NUMERIC_FIELDS))
FEEDS = {feed.name: feed for feed in (PORTFOLIO_FEED, QUOTE_FEED)}


def decode(payloads: DataFrame, element_schema: str = NO_FIELDS_SCHEMA) -> DataFrame:
    """Replace each fetch's ``body`` with ``outcome``, ``results`` and ``page`` (a JSON string) columns.

    The outcome is the first match among ``no_response``, ``http_error``, ``bad_json`` (not a single complete
    object), ``bad_results`` (present, but not an array of objects), ``empty`` and ``ok``. The last two count as
    successful. ``results`` is an array of ``element_schema`` for successful fetches and null otherwise.
    """
    status, body = col("http_status"), col("body")
    # This second parse only runs for the rare bodies that have no parseable results array.
    fallback_outcome = evaluate_once(
        parse_object(body, ALL_FIELDS_SCHEMA),
        lambda fields: when(fields.isNull(), "bad_json")
        .when(map_contains_key(fields, "results"), "bad_results")
        .otherwise("empty"),
    )

    def classify_response(document: Column) -> Column:
        results = document["results"]
        outcome = (
            when(status.isNull(), "no_response")
            .when(status >= 400, "http_error")
            .when(results.isNull(), fallback_outcome)
            .when(exists(results, lambda result: result.isNull()), "bad_results")
            .when(size(results) == 0, "empty")
            .otherwise("ok")
        )
        return struct(
            outcome.alias("outcome"),
            results.alias("results"),
            document["page"].alias("page"),
        )

    document = parse_object(
        body, f"struct<page: string, results: array<{element_schema}>>"
    )
    decoded = payloads.select(
        "*", unpack_struct(evaluate_once(document, classify_response))
    ).drop("body")
    results_or_empty = coalesce("results", array().cast(f"array<{element_schema}>"))
    return decoded.withColumn(
        "results", when(col("outcome").isin(*SUCCESS_OUTCOMES), results_or_empty)
    )


def discover_feed(
    payloads: DataFrame, name: str, max_fields: int = DEFAULT_MAX_FIELDS
) -> Feed:
    """Infer a feed from all fields found in the results, ordered by their average position.

    Column names are lowercased, so fields that differ only in case or collide with a metadata column raise
    ``ValueError``. Exceeding ``max_fields`` also raises, and usually means the payloads use data values as keys.
    """
    results = decode(payloads, ALL_FIELDS_SCHEMA).select(
        explode("results").alias("result")
    )
    positions = results.select(
        posexplode(map_keys("result")).alias("position", "field")
    )
    ordered_fields = (
        positions.groupBy("field")
        .agg(avg("position").alias("position"))
        .orderBy("position", "field")
    )
    feed = Feed(name, tuple(row.field for row in ordered_fields.take(max_fields + 1)))
    if len(feed.fields) > max_fields:
        raise ValueError(
            f"the results hold more than {max_fields} fields; raise the limit or declare the ones to land"
        )
    duplicate_columns = [
        column
        for column, count in Counter(feed.stored_schema().names).items()
        if count > 1
    ]
    if duplicate_columns:
        raise ValueError(
            f"several fields would land as {', '.join(duplicate_columns)}; declare the ones to land"
        )
    return feed


def build_fetch_log(payloads: DataFrame) -> DataFrame:
    """Return one summary row per fetch with its date, outcome, result count and delivery count."""
    day = col("fetched_at").cast("date").alias(PARTITION_DATE_COLUMN)
    row_count = array_size("results").cast("bigint").alias("row_count")
    fetches = decode(payloads).groupBy(
        "fetch_id", "index_code", "fetched_at", "http_status", "outcome", row_count, day
    )
    return fetches.agg(F.count("*").alias("deliveries"))


def extract_raw_rows(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Explode successful fetches into one row per result, with the fetch timestamp and partition date."""
    element_schema = (
        "struct<" + ", ".join(f"{quoted(field)}: string" for field in feed.fields) + ">"
    )
    decoded = decode(
        payloads.withColumn("body", quote_fractions(col("body"))), element_schema
    )
    results = decoded.select(
        "fetch_id",
        "index_code",
        "fetched_at",
        posexplode("results").alias("result_index", "result"),
    )

    def extract_field(field: str) -> Column:
        raw_value = col("result")[field]
        return (
            parse_plain_number(raw_value) if field in NUMERIC_FIELDS else raw_value
        ).alias(field.lower())

    return results.select(
        "fetch_id",
        "result_index",
        "index_code",
        *map(extract_field, feed.fields),
        col("fetched_at").alias(FETCHED_AT_COLUMN),
        col("fetched_at").cast("date").alias(PARTITION_DATE_COLUMN),
    )


def source_key() -> Column:
    """The object key of an index's file of a day, such as ``data/data_particao=2025-01-02/idx_20250102.parquet``."""
    day = col(PARTITION_DATE_COLUMN).cast("string")
    file_stem = concat_ws("_", lower("index_code"), replace(day, lit("-")))
    return concat(
        lit(f"{RAW_PREFIX}{PARTITION_DATE_COLUMN}="),
        day,
        lit("/"),
        file_stem,
        lit(RAW_SUFFIX),
    )


def with_storage_metadata(df: DataFrame) -> DataFrame:
    """Add ``source_key`` to landed rows to match the raw zone schema. ``df`` must already have ``arrived_at``."""
    data_columns = [
        named(name) for name in df.columns if name not in STORAGE_METADATA_COLUMNS
    ]
    return df.select(*data_columns, source_key().alias("source_key"), "arrived_at")
