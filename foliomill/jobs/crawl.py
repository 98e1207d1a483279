"""Schema discovery for raw folders with schema drift."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from foliomill.functions.columns import named
from foliomill.operators.drift import (
    align_to_schema,
    merge_schemas,
    union_with_schema_drift,
)
from foliomill.sources.raw_zone import read_folder_by_schema
from foliomill.storage import StoragePath

_SCHEMA_FILE = "merged_schema.json"


def crawl(spark: SparkSession, raw_dir: str, schema_dir: str) -> DataFrame:
    """Save the merged schema of the files under ``raw_dir`` and profile each column.

    The result lists each column's types and counts the rows in which it is non-null, null or absent.
    """
    source_dfs = read_folder_by_schema(spark, raw_dir)
    merged_schema = merge_schemas([df.schema for df in source_dfs])
    if not merged_schema.fields:
        raise FileNotFoundError(f"no Parquet files under {raw_dir}")
    (StoragePath(spark, schema_dir) / _SCHEMA_FILE).write_text(merged_schema.json())

    distinct_types = sort_array(collect_set("type"))
    is_present = col("type").isNotNull()
    profiles_df = reduce(
        DataFrame.union, [_profile_columns(df, merged_schema) for df in source_dfs]
    )
    return profiles_df.groupBy("column_name").agg(
        array_join(distinct_types, ",").alias("types_seen"),
        when(size(distinct_types) == 1, F.min("type"))
        .otherwise("string")
        .alias("merged_type"),
        F.sum("filled").alias("rows_filled"),
        F.sum(when(is_present, col("rows") - col("filled")).otherwise(0)).alias(
            "rows_null"
        ),
        F.sum(when(is_present, 0).otherwise(col("rows"))).alias("rows_absent"),
    )


def load_crawled_schema(spark: SparkSession, schema_dir: str) -> StructType:
    """Load the schema saved by :func:`crawl`."""
    return StructType.fromJson(
        json.loads((StoragePath(spark, schema_dir) / _SCHEMA_FILE).read_text())
    )


def read_crawled(spark: SparkSession, raw_dir: str, schema_dir: str) -> DataFrame:
    """Read all rows under ``raw_dir`` into one DataFrame with the saved schema."""
    return union_with_schema_drift(
        read_folder_by_schema(spark, raw_dir), load_crawled_schema(spark, schema_dir)
    )


def _profile_columns(df: DataFrame, merged_schema: StructType) -> DataFrame:
    """Profile ``df`` in a single pass, returning one row per merged column. Absent columns have a null type."""
    types_by_name = {
        field.name.lower(): field.dataType.simpleString().removesuffix("_ntz")
        for field in df.schema
    }
    column_stats = [
        struct(
            lit(name.lower()).alias("column_name"),
            lit(types_by_name.get(name.lower())).cast("string").alias("type"),
            count(named(name)).alias("filled"),
            count("*").alias("rows"),
        )
        for name in merged_schema.names
    ]
    return (
        align_to_schema(df, merged_schema)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )
