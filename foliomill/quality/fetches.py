"""Data quality checks for fetched payloads before ingestion."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    map_entries,
    map_keys,
    reverse,
    size,
    transform,
    when,
)

from foliomill.functions.json_text import json_type, mark_string_values, quote_fractions
from foliomill.functions.numbers import weight_from_text
from foliomill.operators.roles import LANDING_METADATA_COLUMNS
from foliomill.sources.payloads import ALL_FIELDS_SCHEMA, decode

# Number of results requested per page.
PAGE_SIZE = 120


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("feed", lit(name)) for name, df in feeds.items()],
    )


def compute_fetch_metrics(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fetch's outcome and, if successful, its row and column counts, including metadata columns."""
    field_names = array_distinct(
        flatten(transform("results", lambda result: map_keys(result)))
    )
    return decode(_union_feeds(feeds), ALL_FIELDS_SCHEMA).select(
        "feed",
        "fetch_id",
        "index_code",
        "outcome",
        array_size("results").cast("bigint").alias("row_count"),
        (array_size(field_names) + len(LANDING_METADATA_COLUMNS)).alias("column_count"),
    )


def find_truncated_fetches(
    payloads_df: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return successful portfolio fetches with fewer rows than declared, along with the total weight received."""
    decoded_df = decode(
        payloads_df.withColumn("body", quote_fractions(col("body"))),
        "struct<part: string>",
    )
    received_rows = array_size("results").cast("bigint")
    weights = array_compact(
        transform("results.part", lambda text: weight_from_text(text))
    )
    return decoded_df.select(
        "fetch_id",
        "index_code",
        "fetched_at",
        from_json("page", "totalRecords bigint")["totalRecords"].alias("declared_rows"),
        received_rows.alias("received_rows"),
        when(received_rows >= page_size, "page_limit")
        .otherwise("cut_short")
        .alias("cause"),
        aggregate(weights, lit(0.0), lambda total, weight: total + weight).alias(
            "weight_received"
        ),
    ).filter(col("declared_rows") > col("received_rows"))


def compute_field_drift(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile schema drift in successful fetches: counts and first/last seen times per feed, field and JSON type."""
    marked_df = _union_feeds(feeds).withColumn("body", mark_string_values(col("body")))
    fetch_keys = ["feed", "fetch_id", "fetched_at"]
    results_df = decode(marked_df, ALL_FIELDS_SCHEMA).select(
        *fetch_keys, explode("results").alias("result")
    )
    fields_df = results_df.select(
        *fetch_keys, inline(_deduplicate_entries(col("result")))
    )
    field_counts_df = fields_df.groupBy(
        *fetch_keys,
        col("key").alias("field_name"),
        json_type(col("value")).alias("json_type"),
    ).count()
    return field_counts_df.groupBy("feed", "field_name", "json_type").agg(
        F.sum("count").alias("element_count"),
        count("*").alias("fetch_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def _deduplicate_entries(field_map: Column) -> Column:
    """Return map entries deduplicated by key, keeping the last value. ``from_json`` preserves duplicate keys."""
    entries = map_entries(field_map)
    keys = map_keys(field_map)
    deduplicated = F.filter(
        entries,
        lambda entry, index: size(keys) - array_position(reverse(keys), entry["key"])
        == index,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )
