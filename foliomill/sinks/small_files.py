"""Read and write tables with a large number of small partitions.

Without its native library, Hadoop spawns a ``chmod`` process for every directory and file it creates on a local or
mounted disk, which costs far more than writing a few rows. On those disks, Spark shuffles and sorts the rows and tasks
write them with Arrow. Spark's scan also plans every file on the driver and initializes a reader for each, so large
tables of small files are listed and read directly on the executors.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    nvl,
)

from foliomill.storage import StoragePath
from foliomill.workspace import checkpoint_with_metrics, unique_name

# Spark's directory name for a null partition value, and the characters it escapes in other values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPES = {code: f"%{code:02X}" for code in (*range(1, 32), *b"\"#%'*/:=?\\\x7f{[]^")}

# Break-even point: Spark scans this many directories in about the time it takes to launch the Arrow reader's jobs.
MAX_SCANNED_FOLDERS = 1_000

_SPLITS_PER_TASK = 128
_ROWS_PER_BATCH = 1_000
# Spark coalesces shuffle partitions into one task per core, plus a straggler task for the remainder.
# Small partitions keep that remainder small.
_PARTITIONS_PER_CORE = 64


def coalesce_small_files(scan_df: DataFrame) -> DataFrame:
    """Eagerly list a scan's small files and coalesce its splits into fewer tasks.

    Spark assumes a 4 MB open cost per file, which creates many tiny tasks, each with its own shuffle or output files.
    """
    splits = scan_df.select().rdd.getNumPartitions()
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.coalesce(cores * math.ceil(splits / cores / _SPLITS_PER_TASK))
        if splits > cores
        else scan_df
    )


def read_small_files(
    scan_df: DataFrame,
    table: str,
    partitions_df: DataFrame,
    partition_by: Sequence[str],
) -> DataFrame | None:
    """Read all rows of ``scan_df`` from the local path ``table``. Executors list files eagerly and read them lazily.

    Return None to fall back to Spark's scan if there are few partitions or one is missing from its default location.
    """
    if partitions_df.count() <= MAX_SCANNED_FOLDERS:
        return None
    files, [missing_count] = checkpoint_with_metrics(
        _list_files(partitions_df, table), count_if(isnull("file"))
    )
    if missing_count:
        return None
    stringified_df = scan_df.withColumns(
        {name: col(name).cast("string") for name in partition_by}
    )
    rows = _read_file_rows(files, table, stringified_df.limit(0), partition_by)
    partition_casts = {
        name: col(name).cast(scan_df.schema[name].dataType) for name in partition_by
    }
    return rows.withColumns(partition_casts).to(scan_df.schema)


def append_small_files(
    rows: DataFrame,
    table: StoragePath,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> tuple[int, list[Any]]:
    """Append Snappy Parquet files to a table, and return the row count and the first partition column's values.

    Files are committed only after all of them are staged, so failed or duplicate task attempts add no data.
    """
    string_columns = {
        name: nullif(make_valid_utf8(col(name).cast("string")), lit(""))
        for name in partition_by
    }
    stringified_df = rows.withColumns(
        {
            name: nvl(column, lit(NULL_PARTITION))
            for name, column in string_columns.items()
        }
    )
    num_partitions = (
        _PARTITIONS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    sorted_df = stringified_df.hint(
        "rebalance", num_partitions, *partition_by
    ).sortWithinPartitions(*partition_by, *sort_by)
    partition_value = nullif("value", lit(NULL_PARTITION)).cast(
        rows.schema[partition_by[0]].dataType
    )
    staging_dir = table / f"_{unique_name('files')}"
    try:
        staged_files = _write_staged_files(
            sorted_df, partition_by, staging_dir.local_path()
        )
        files, [row_count, values] = checkpoint_with_metrics(
            staged_files, F.sum("rows"), collect_set(partition_value)
        )
        _move_into_place(files, staging_dir.local_path(), table.local_path())
    finally:
        staging_dir.discard()
    (table / "_SUCCESS").write_text()
    rows.sparkSession.catalog.refreshByPath(table.path)
    return row_count or 0, values


def _write_staged_files(
    rows: DataFrame, partition_by: Sequence[str], stage: str
) -> DataFrame:
    """Write each partition's consecutive rows to ``<stage>/<attempt>/<folder>`` and return a file manifest."""

    # Nested functions are serialized with the job, so executors do not need this package installed.
    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, ...], pa.RecordBatch]]:
        for batch in batches:
            data = batch.select(
                [name for name in batch.schema.names if name not in partition_by]
            )
            offset = 0
            for values, group in groupby(
                zip(*[batch.column(name).to_pylist() for name in partition_by])
            ):
                length = len(list(group))
                yield values, data.slice(offset, length)
                offset += length

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, manifest = uuid.uuid4().hex, []
        for values, group in groupby(split_by_partition(batches), itemgetter(0)):
            data = pa.Table.from_batches([batch for _, batch in group])
            partition_dir = "/".join(
                f"{name}={value.translate(_ESCAPES)}"
                for name, value in zip(partition_by, values)
            )
            path = f"{stage}/{attempt_id}/{partition_dir}"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            # In very small files, dictionaries and statistics take more space than the values.
            is_large = data.num_rows > 100
            options = {
                "use_dictionary": is_large,
                "write_statistics": is_large,
                "store_schema": False,
            }
            # Buffer in memory: with a Python file object, Arrow would call back into Python several times per column.
            buffer = pa.BufferOutputStream()
            pq.write_table(data, buffer, compression="snappy", **options)
            with open(path, "xb") as file:
                file.write(buffer.getvalue())
            manifest.append(
                {
                    "attempt": attempt_id,
                    "folder": partition_dir,
                    "value": values[0],
                    "rows": data.num_rows,
                }
            )
            if len(manifest) == 10_000:
                yield pa.RecordBatch.from_pylist(manifest)
                manifest = []
        if manifest:
            yield pa.RecordBatch.from_pylist(manifest)

    return rows.mapInArrow(
        write_batches, "attempt string, folder string, value string, rows bigint"
    )


def _move_into_place(files: DataFrame, stage: str, table: str) -> None:
    """Move staged files into their partition directories. Runs on the executors and is idempotent."""

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for attempt_id, partition_dir in zip(*batch.to_pydict().values()):
                target_path = (
                    f"{table}/{partition_dir}/part-{attempt_id}.snappy.parquet"
                )
                os.makedirs(f"{table}/{partition_dir}", exist_ok=True)
                try:
                    os.rename(f"{stage}/{attempt_id}/{partition_dir}", target_path)
                except FileNotFoundError:
                    if not os.path.exists(target_path):
                        raise
            yield batch

    moves_df = files.select("attempt", "folder")
    moves_df.mapInArrow(move_files, moves_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _list_files(partitions_df: DataFrame, table: str) -> DataFrame:
    """List the files Spark would read in each partition. A missing directory yields one row with a null ``file``."""

    def list_data_files(directory: str) -> list[str | None]:
        try:
            with os.scandir(f"{table}/{directory}") as entries:
                file_names = [
                    entry.name
                    for entry in entries
                    if entry.is_file() and entry.stat().st_size
                ]
        except FileNotFoundError:
            return [None]
        return [
            name
            for name in file_names
            if not name.startswith(("_", ".")) and not name.endswith("._COPYING_")
        ]

    def build_manifest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [
                {"folder": directory, "file": name}
                for directory in batch[0].to_pylist()
                for name in list_data_files(directory)
            ]
            yield pa.RecordBatch.from_pylist(
                files, pa.schema({"folder": pa.string(), "file": pa.string()})
            )

    return partitions_df.mapInArrow(build_manifest, "folder string, file string")


def _read_file_rows(
    files: DataFrame, table: str, empty: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Read ``files`` using the schema of ``empty``. Columns match case-insensitively and are null if missing."""
    schema = empty.toArrow().schema

    def iter_file_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            for partition_dir, name in zip(*batch.to_pydict().values()):
                path = f"{table}/{partition_dir}/{name}"
                try:
                    with pa.OSFile(path) as file:
                        reader = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
                        yield from (
                            (partition_dir, data)
                            for data in reader.iter_batches(
                                _ROWS_PER_BATCH, use_threads=False
                            )
                        )
                except (OSError, pa.ArrowInvalid) as error:
                    raise OSError(f"{path} cannot be read as Parquet") from error

    def combine_batches(
        buffer: list[tuple[str, pa.RecordBatch]],
    ) -> list[pa.RecordBatch]:
        data = pa.Table.from_batches([batch for _, batch in buffer]).combine_chunks()
        columns = dict(zip(map(str.lower, data.column_names), data.columns))
        path_segments = [
            partition_dir.split("/")
            for partition_dir, batch in buffer
            for _ in range(batch.num_rows)
        ]
        for depth, name in enumerate(partition_by):
            values = [
                unquote(segments[depth].partition("=")[2]) for segments in path_segments
            ]
            columns[name.lower()] = pa.array(
                [None if text == NULL_PARTITION else text for text in values],
                pa.string(),
            )
        arrays = [
            columns.get(field.name.lower(), pa.nulls(data.num_rows, field.type))
            for field in schema
        ]
        return pa.Table.from_arrays(arrays, schema=schema).to_batches()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, schema_group in groupby(
            iter_file_batches(batches), lambda item: item[1].schema
        ):
            buffer, row_count = [], 0
            for partition_dir, batch in schema_group:
                if row_count >= _ROWS_PER_BATCH:
                    yield from combine_batches(buffer)
                    buffer, row_count = [], 0
                buffer.append((partition_dir, batch))
                row_count += batch.num_rows
            yield from combine_batches(buffer)

    return files.mapInArrow(read_files, empty.schema)
