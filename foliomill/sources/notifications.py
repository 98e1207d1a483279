"""Parse storage event notifications and determine which ones trigger a refine run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from foliomill.functions.columns import evaluate_once, unpack_struct
from foliomill.functions.json_text import json_type, mark_string_values, parse_object
from foliomill.functions.object_keys import (
    CREATED,
    RAW_PREFIX,
    RAW_SUFFIX,
    is_raw_file,
    object_uri,
)
from foliomill.functions.times import parse_iso_time

RECORD_SCHEMA = (
    "struct<eventTime: string, eventName: string, s3: struct<bucket: struct<name: string>, "
    "object: struct<key: string, size: bigint, sequencer: string>>>"
)


def _parse_record_list(body: Column) -> Column:
    """Parse the ``Records`` array, returning null if the body is not a JSON object containing one.

    A single element of the wrong type fails the typed parse, so fall back to parsing elements individually.
    Only JSON objects count as records; strings do not, even if they contain valid JSON.
    """
    typed_records = parse_object(body, f"struct<Records: array<{RECORD_SCHEMA}>>")[
        "Records"
    ]
    raw_records = parse_object(body, "struct<Records: array<string>>")["Records"]
    marked_records = parse_object(
        mark_string_values(body), "struct<Records: array<string>>"
    )["Records"]

    def parse_if_object(raw_json: Column, marked_json: Column) -> Column:
        return when(
            json_type(marked_json) == "object", from_json(raw_json, RECORD_SCHEMA)
        )

    return coalesce(
        typed_records, zip_with(raw_records, marked_records, parse_if_object)
    )


def _bucket_name(record: Column) -> Column:
    return record["s3"]["bucket"]["name"]


def _object_key(record: Column) -> Column:
    return record["s3"]["object"]["key"]


def parse_records(notifications: DataFrame) -> DataFrame:
    """Explode parseable notifications into one row per record. Keys are not decoded; missing fields are null."""
    record = col("record")
    exploded_records = posexplode(_parse_record_list(col("body"))).alias(
        "record_index", "record"
    )
    return notifications.select(
        "notification_id", "received_at", exploded_records
    ).select(
        "notification_id",
        "received_at",
        "record_index",
        record["eventName"].alias("event_name"),
        parse_iso_time(record["eventTime"]).alias("event_time"),
        _bucket_name(record).alias("bucket_name"),
        _object_key(record).alias("object_key"),
        record["s3"]["object"]["size"].alias("size_bytes"),
        record["s3"]["object"]["sequencer"].alias("sequencer"),
        object_uri(_bucket_name(record), _object_key(record)).alias("object_uri"),
    )


def event_filter_result() -> Column:
    """Return the first bucket event filter check that a :func:`parse_records` row fails, or ``passed``."""
    event = col("event_name")
    key = col("object_key")
    return (
        when(event.isNull() | col("bucket_name").isNull() | key.isNull(), "incomplete")
        .when(~event.startswith(CREATED), "other_event")
        .when(~key.startswith(RAW_PREFIX), "other_prefix")
        .when(~key.endswith(RAW_SUFFIX), "other_suffix")
        .otherwise("passed")
    )


def get_trigger_records(notifications: DataFrame) -> DataFrame:
    """Return the object-created event records for raw files."""
    return parse_records(notifications).filter(event_filter_result() == "passed")


def get_dispatch_decisions(notifications: DataFrame) -> DataFrame:
    """Return one decision per notification, based on its first record that is malformed or refers to a raw file.

    A raw file yields ``started`` with its bucket, key and record index. A record missing its bucket or key, or a
    body with no parseable ``Records`` array, yields ``error``. If no record matches, the outcome is ``ignored``.
    """

    def is_malformed(record: Column) -> Column:
        return _bucket_name(record).isNull() | _object_key(record).isNull()

    def find_first_match(records: Column) -> Column:
        indexed = transform(
            records,
            lambda record, index: struct(record.alias("record"), index.alias("at")),
        )
        matches = F.filter(
            indexed,
            lambda x: is_malformed(x["record"]) | is_raw_file(_object_key(x["record"])),
        )
        return struct(
            records.isNull().alias("unreadable"), get(matches, 0).alias("first")
        )

    parsed = notifications.select(
        "*",
        unpack_struct(evaluate_once(_parse_record_list(col("body")), find_first_match)),
    )
    first_match = col("first")
    record = col("first.record")
    is_error = col("unreadable") | (first_match.isNotNull() & is_malformed(record))
    is_started = ~is_malformed(record)
    return parsed.select(
        "notification_id",
        "received_at",
        when(is_error, 500).otherwise(200).alias("status_code"),
        when(is_error, "error")
        .when(is_started, "started")
        .otherwise("ignored")
        .alias("outcome"),
        when(is_started, _bucket_name(record)).alias("source_bucket"),
        when(is_started, _object_key(record)).alias("source_key"),
        when(is_started, first_match["at"]).alias("record_index"),
    )
