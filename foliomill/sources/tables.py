"""Schemas, paths, and batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from foliomill.functions.columns import quoted
from foliomill.session import batched_listing
from foliomill.sources.raw_zone import with_root_path
from foliomill.storage import StoragePath

RAW_PORTFOLIO_SCHEMA = (
    "cod string, asset string, type string, segment string, part string, theoricalqty string, "
    "data_processamento timestamp_ntz, data_particao date, index_code string, source_key string, "
    "arrived_at timestamp_ntz"
)
RAW_QUOTES_SCHEMA = (
    "cod string, asset string, type string, prcabert double, prcfchmt double, prcmax double, prcmin double, "
    "voltot double, data_processamento timestamp_ntz, data_particao date"
)
PAYLOADS_SCHEMA = "fetch_id bigint, index_code string, fetched_at timestamp_ntz, http_status int, body string"
NOTIFICATIONS_SCHEMA = "notification_id bigint, received_at timestamp_ntz, body string"
RUNS_SCHEMA = "run_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, run_state string, attempt int"

DECLARED_SCHEMAS = {
    "raw_portfolio": RAW_PORTFOLIO_SCHEMA,
    "raw_quotes": RAW_QUOTES_SCHEMA,
    "portfolio_payloads": PAYLOADS_SCHEMA,
    "quote_payloads": PAYLOADS_SCHEMA,
    "object_notifications": NOTIFICATIONS_SCHEMA,
    "etl_runs": RUNS_SCHEMA,
}
_DOCUMENT_SCHEMAS = (PAYLOADS_SCHEMA, NOTIFICATIONS_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def tables_pattern(data_dir: str, *names: str) -> str:
    """Return a glob that matches only the named tables in ``data_dir``."""
    return table_path(data_dir, "{" + ",".join(names) + "}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return spark.range(0).selectExpr(null_exprs).limit(0)


def has_split_per_core(scan: DataFrame) -> bool:
    """Return whether a file scan has at least one split per core, making it fully parallel without a shuffle."""
    return (
        scan.rdd.getNumPartitions() >= scan.sparkSession.sparkContext.defaultParallelism
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    return read_folder(spark, table_path(data_dir, name), DECLARED_SCHEMAS.get(name))


def read_folder(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or folder tree."""
    with batched_listing(spark):
        df = (spark.read.schema(schema) if schema else spark.read).parquet(folder)
    return _repartition_documents(df, df) if schema in _DOCUMENT_SCHEMAS else df


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a folder and its partitions, optionally limiting the files per micro-batch."""
    return (
        _file_stream_reader(spark, max_files_per_batch).schema(schema).parquet(folder)
    )


def stream_file_names(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataFrame:
    """Stream a recursive file listing of a folder. Files are only opened if the ``content`` column is used."""
    reader = (
        _file_stream_reader(spark, max_files_per_batch)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    files = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(folder)
    return with_root_path(files, folder)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a table's files in place, splitting any backlog into micro-batches."""
    path = table_path(data_dir, name)
    schema = DECLARED_SCHEMAS[name]
    # The file stream source only accepts a single file through a glob.
    source = (
        path if StoragePath(spark, path).is_folder() else tables_pattern(data_dir, name)
    )
    stream = stream_folder(spark, source, schema, max_files_per_batch)
    return (
        _repartition_documents(stream, spark.read.schema(schema).parquet(path))
        if schema in _DOCUMENT_SCHEMAS
        else stream
    )


def _file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files modified over a week before the newest one it has seen, which can miss copied files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if max_files_per_batch is None
        else reader.option("maxFilesPerTrigger", max_files_per_batch)
    )


def _repartition_documents(documents: DataFrame, scan: DataFrame) -> DataFrame:
    """Repartition documents by ID if ``scan`` has too few splits to use every core.

    JSON compresses so well that a few row groups can take minutes to parse. Large inputs are not shuffled.
    """
    if has_split_per_core(scan):
        return documents
    return documents.repartition(
        scan.sparkSession.sparkContext.defaultParallelism, documents.columns[0]
    )
