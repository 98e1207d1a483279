"""Helpers for the object keys and event names in storage notifications. All matching is case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, replace, substring_index

# Key prefix and suffix of raw files, and event name prefixes for writes and deletes.
RAW_PREFIX = "data/"
RAW_SUFFIX = ".parquet"
CREATED = "ObjectCreated:"
REMOVED = "ObjectRemoved:"


def is_raw_file(key: Column) -> Column:
    """Check whether a key refers to a Parquet file in the raw zone."""
    return key.startswith(RAW_PREFIX) & key.endswith(RAW_SUFFIX)


def decode_equals_signs(key: Column) -> Column:
    """Decode ``%3D`` to ``=`` in a key; notifications use both forms in date partition paths."""
    return replace(key, lit("%3D"), lit("="))


def parent_prefix(key: Column) -> Column:
    """Return the part of a key before its last slash."""
    return left(key, length(key) - length(substring_index(key, "/", -1)) - 1)


def object_uri(bucket: Column, key: Column) -> Column:
    """Return the object's S3 URI, or null if the bucket or key is null."""
    return concat(lit("s3://"), bucket, lit("/"), key)
