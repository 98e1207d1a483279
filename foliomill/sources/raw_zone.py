"""Read directory trees of raw Parquet files whose schemas are not known in advance."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    when,
)

from foliomill.functions.columns import named
from foliomill.session import batched_listing, using_settings
from foliomill.storage import StoragePath
from foliomill.workspace import checkpoint_dataframe

# Metadata columns added to every raw row during ingestion.
PARTITION_DATE_COLUMN = "data_particao"
FETCHED_AT_COLUMN = "data_processamento"
# Columns that uniquely identify a stored file version.
FILE_VERSION_COLUMNS = [
    PARTITION_DATE_COLUMN,
    "source_key",
    FETCHED_AT_COLUMN,
    "arrived_at",
]

# Spark's binaryFile source only loads whole files. Above this size, Arrow reads just the footer directly.
MAX_FETCHED_FILE_BYTES = 128 * 2**20

_GLOB_SUFFIX_PATTERN = re.compile(r"/[^/]*[*?\[{].*")
_GLOB_METACHAR_PATTERN = r"[*?\[\]{}\\]"
# With type inference enabled, Spark would read the partition cod=0012 as the number 12.
_NO_PARTITION_TYPE_INFERENCE_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def read_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Read the date partitions of ``folder`` with schema merging. The result has no columns if there are no files.

    If the date appears in both a file and its partition path, the partition value takes precedence. Files with
    conflicting column types raise an error; read those with :func:`read_folder_by_schema`.
    """
    try:
        with batched_listing(spark):
            return spark.read.parquet(folder, mergeSchema=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.range(0).select()


def read_raw_files(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read ``folder`` recursively into one DataFrame, or several if column types or partition layouts conflict.

    Partition folders (``column=value``) add string columns, except for the partition date, which is cast to a date.
    """
    if StoragePath(spark, folder).is_file():
        return [read_raw_zone(spark, folder)]
    layouts = (
        _with_partition_layout(_list_files(spark, folder))
        .select("root", "base", "nesting")
        .distinct()
        .take(2)
    )
    if len(layouts) == 1:
        options = {"mergeSchema": True, "recursiveFileLookup": not layouts[0].nesting}
        try:
            return [
                _read_partition_tree(
                    spark, *layouts[0], lambda reader: reader.parquet(folder, **options)
                )
            ]
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
    return read_folder_by_schema(spark, folder)


def read_folder_by_schema(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema under ``folder`` (a path or glob), ordered by path."""
    includes_all_files = (
        not _GLOB_SUFFIX_PATTERN.search(folder)
        and StoragePath(spark, folder).is_folder()
    )
    return read_files_by_schema(
        _list_files(spark, folder), whole_folders=includes_all_files
    )


def read_files_by_schema(
    files: DataFrame, whole_folders: bool = False
) -> list[DataFrame]:
    """Return one DataFrame per schema and partition layout in a ``binaryFile`` listing with a ``root`` column.

    Footers are read on the executors, and only one row per group is collected. Set ``whole_folders`` if ``files``
    lists every file in its folders, so that single-schema folders can be read by folder path.
    """
    file_metadata = _with_schema_fingerprint(_with_partition_layout(files))
    paths = checkpoint_dataframe(
        _collapse_paths_to_folders(checkpoint_dataframe(file_metadata))
        if whole_folders
        else file_metadata
    )
    group_keys = ["root", "base", "nesting", "fingerprint"]
    dfs = []
    for group in (
        paths.groupBy(group_keys)
        .agg(F.min("path").alias("path"))
        .orderBy("path")
        .collect()
    ):
        group_paths = paths.filter(
            array(*group_keys) == array(*[lit(group[name]) for name in group_keys])
        )
        dfs.append(
            _read_partition_tree(
                files.sparkSession,
                *group[:3],
                lambda reader, group_paths=group_paths: _scan_paths(
                    reader, group_paths
                ),
            )
        )
    return dfs or [files.sparkSession.range(0).select()]


def with_root_path(files: DataFrame, folder: str) -> DataFrame:
    """Add the ``root`` path for partition discovery, derived from the path or glob used to list the files."""
    root = StoragePath(files.sparkSession, _GLOB_SUFFIX_PATTERN.sub("", folder))
    return files.withColumn("root", lit(root.absolute()))


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    with batched_listing(spark):
        return with_root_path(
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder),
            folder,
        )


def _with_partition_layout(files: DataFrame) -> DataFrame:
    """Add ``nesting`` (columns of the innermost contiguous partition folders) and ``base`` (the path above them)."""
    relative_dir = regexp_replace(
        substring("path", length("root") + 1, length("path")), r"/[^/]*\z", ""
    )
    base = regexp_extract(relative_dir, r"\A(.*/[^/=]+)(?=/[^/=]+=)", 1)
    partition_path = substring(relative_dir, length(base) + 1, length(relative_dir))
    nesting = array_join(regexp_extract_all(partition_path, lit("/([^/=]+)=")), "/")
    return files.filter(col("length") > 0).withColumns(
        {"base": base, "nesting": nesting}
    )


def _collapse_paths_to_folders(files: DataFrame) -> DataFrame:
    """Replace file paths with their folder's path if that folder has a single schema and no subfolders."""
    files = files.withColumn("folder", regexp_replace("path", r"/[^/]*\z", ""))
    folders = files.groupBy("folder").agg(
        (F.min("fingerprint") == F.max("fingerprint")).alias("is_uniform")
    )
    segments = split("folder", "/")
    ancestors = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "/")
    )
    uniform_leaves = folders.filter("is_uniform").join(
        folders.select(explode(ancestors).alias("folder")), "folder", "left_anti"
    )
    scan_path = when(col("is_uniform"), col("folder")).otherwise(col("path"))
    return (
        files.join(uniform_leaves, "folder", "left")
        .withColumn("path", scan_path)
        .distinct()
    )


def _scan_paths(reader: DataFrameReader, paths: DataFrame) -> DataFrame:
    """Read Parquet paths without collecting them to Python. The JVM planner holds a scan's file list anyway."""
    spark = paths.sparkSession
    escaped_paths = paths.select(
        regexp_replace("path", _GLOB_METACHAR_PATTERN, r"\\$0")
    )
    jvm_paths = getattr(escaped_paths._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).collect()
    return DataFrame(reader._jreader.parquet(jvm_paths), spark)


def _read_partition_tree(
    spark: SparkSession,
    root: str,
    base: str,
    nesting: str,
    scan: Callable[[DataFrameReader], DataFrame],
) -> DataFrame:
    with batched_listing(spark), using_settings(
        spark, _NO_PARTITION_TYPE_INFERENCE_CONF
    ):
        df = scan(spark.read.option("basePath", root + base) if nesting else spark.read)
    # Spark only discovers contiguous partition folders, so add those above a non-partition folder as literals.
    partition_values = {
        unquote(name): lit(unquote(value))
        for name, value in re.findall("/([^/=]+)=([^/]*)", base)
    }
    partition_values |= {
        unquote(name): named(unquote(name)) for name in nesting.split("/") if name
    }
    return df.withColumns(
        {
            name: value.cast("date" if name == PARTITION_DATE_COLUMN else "string")
            for name, value in partition_values.items()
        }
    )


def _with_schema_fingerprint(files: DataFrame) -> DataFrame:
    # Nested functions are pickled by value, so executors need pyarrow but not this package.
    def read_footers(batches):
        import hashlib

        import pyarrow as pa
        import pyarrow.parquet as pq

        def hash_schema(path: str, content: pa.Scalar) -> str:
            arrow_path = re.sub("^s3[an]:", "s3:", path.removeprefix("file:"))
            try:
                schema = pq.read_schema(
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else arrow_path
                )
            except pa.ArrowInvalid as error:
                raise ValueError(f"{path} is not a Parquet file") from error
            schema_text = schema.to_string(
                show_field_metadata=False, show_schema_metadata=False
            )
            return hashlib.sha256(schema_text.encode()).hexdigest()

        for batch in batches:
            fingerprints = pa.array(
                map(hash_schema, batch["path"].to_pylist(), batch["content"]),
                pa.string(),
            )
            yield batch.drop_columns("content").append_column(
                "fingerprint", fingerprints
            )

    is_small = col("length") <= MAX_FETCHED_FILE_BYTES
    path_columns = ["path", "root", "base", "nesting"]
    small = files.filter(is_small).select(*path_columns, "content")
    large = files.filter(~is_small).select(path_columns)
    schema = ", ".join(f"{name} string" for name in [*path_columns, "fingerprint"])
    return small.unionByName(large, allowMissingColumns=True).mapInArrow(
        read_footers, schema
    )
