"""Register a Parquet directory as an external table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from foliomill.functions.columns import quoted
from foliomill.session import using_settings
from foliomill.sinks.small_files import NULL_PARTITION
from foliomill.storage import StoragePath

# Catalog tools use these table properties to identify Snappy-compressed Parquet data.
TABLE_PROPERTIES = {
    "classification": "parquet",
    "compressionType": "snappy",
    "typeOfData": "file",
}


def quote_table_name(name: str) -> str:
    """Quote a ``table`` or ``database.table`` name for use in SQL."""
    return ".".join(quoted(part) for part in name.split("."))


def publish_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    description: str,
    comments: Mapping[str, str],
) -> None:
    """Drop and recreate the external table ``name`` at ``path``, and register all its partitions.

    Data files are not modified. An existing managed table is rejected, since dropping it would delete its data.
    Catalog errors propagate to the caller.
    """
    table = quote_table_name(name)
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} exists and is not an external table")
    column_defs = [
        f"{quoted(field.name)} {field.dataType.simpleString()} COMMENT {_quote_string_literal(comments[field.name])}"
        for field in schema
    ]
    properties = [
        f"{_quote_string_literal(key)} = {_quote_string_literal(value)}"
        for key, value in TABLE_PROPERTIES.items()
    ]
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE EXTERNAL TABLE {table} ({', '.join(column_defs)}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))}) LOCATION {_quote_string_literal(path)} "
        f"COMMENT {_quote_string_literal(description)} TBLPROPERTIES ({', '.join(properties)})"
    )
    if not StoragePath(spark, path).exists():
        return
    # Skip file size statistics: gathering them lists every partition again, and only Hive uses them.
    with using_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
        spark.catalog.recoverPartitions(table)


def is_published(spark: SparkSession, name: str, path: str, schema: StructType) -> bool:
    """Return whether ``name`` is an external table at ``path`` that has every column in ``schema``."""
    table = quote_table_name(name)
    if not spark.catalog.tableExists(table):
        return False
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
    )
    expected_columns = {(field.name, field.dataType.simpleString()) for field in schema}
    is_external_at_path = (
        metadata["type"] == "EXTERNAL" and metadata["location"] == path
    )
    return is_external_at_path and expected_columns <= set(spark.table(table).dtypes)


def list_registered_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return the partitions registered in the catalog as Hive-style partition paths."""
    return spark.sql(f"SHOW PARTITIONS {quote_table_name(name)}")


def add_partitions(spark: SparkSession, name: str, partitions: Iterator[Row]) -> None:
    """Register the given partitions, skipping existing ones. The table stays readable throughout."""
    while clauses := [
        _format_partition_spec(partition.asDict())
        for partition in islice(partitions, 500)
    ]:
        spark.sql(
            f"ALTER TABLE {quote_table_name(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )
    spark.catalog.refreshTable(quote_table_name(name))


def drop_partitions(
    spark: SparkSession, name: str, column: str, values: Iterable[object]
) -> None:
    """Drop partitions of an external table from the catalog. Data files are not modified."""
    for value in values:
        # Not every catalog supports dropping by a partial partition spec, so look up the full specs.
        for [path] in spark.sql(
            f"SHOW PARTITIONS {quote_table_name(name)} {_format_partition_spec({column: value})}"
        ).collect():
            full_spec = dict(
                map(unquote, segment.split("=")) for segment in path.split("/")
            )
            spark.sql(
                f"ALTER TABLE {quote_table_name(name)} DROP IF EXISTS {_format_partition_spec(full_spec)}"
            )


def _format_partition_spec(spec: Mapping[str, object]) -> str:
    string_spec = {
        column: NULL_PARTITION if value is None else str(value)
        for column, value in spec.items()
    }
    return (
        "PARTITION ("
        + ", ".join(
            f"{quoted(column)} = {_quote_string_literal(text)}"
            for column, text in string_spec.items()
        )
        + ")"
    )


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
