"""Merge schemas and union DataFrames with schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from foliomill.functions.columns import named


def merge_schemas(schemas: Sequence[StructType]) -> StructType:
    """Merge schemas case-insensitively, keeping first-seen names and order. Conflicting types fall back to string."""
    merged: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        merged_field = merged.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        if merged_field.dataType != field.dataType:
            merged_field.dataType = StringType()
    return StructType(list(merged.values()))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to the column names and order of ``schema``. Missing columns are null; the rest keep their type."""
    columns = {name.lower(): named(name) for name in df.columns}
    return df.select(
        [
            columns.get(field.name.lower(), lit(None).cast(field.dataType)).alias(
                field.name
            )
            for field in schema
        ]
    )


def union_with_schema_drift(
    dfs: Sequence[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union ``dfs`` after casting them to ``schema``, which defaults to their merged schema."""
    if schema is None:
        if len(dfs) == 1:
            return dfs[0]
        schema = merge_schemas([df.schema for df in dfs])
    columns = [
        named(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    return reduce(
        DataFrame.union, [align_to_schema(df, schema).select(columns) for df in dfs]
    )
