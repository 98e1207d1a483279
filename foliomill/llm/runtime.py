"""Runtime support for corpus operators: shipping code to executors and materialising intermediate tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from importlib import resources
from typing import Any
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from foliomill.session import using_settings
from foliomill.storage import StoragePath
from foliomill.workspace import new_scratch_path, unique_name

BATCH_BYTES = 5 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TEMP_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def prepare_workers(spark: SparkSession | None = None) -> None:
    """Make this library importable in the Python workers, whether or not it is installed there.

    Spark's default Arrow batch size assumes narrow rows, so this also sets a byte limit suited to documents unless the
    session already has one. The setting must persist because results are evaluated lazily, after the operator returns.
    """
    spark = spark or SparkSession.active()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("foliomill"), "foliomill"
        ):
            archive.writestr(name, source)
    zip_path = StoragePath(spark, f"{new_scratch_path(spark, 'library')}.zip")
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute())
    _prepared_contexts.add(spark.sparkContext)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in the shared scratch directory and read it back.

    The table survives executor loss, so upstream shuffle files are released immediately. Unlike a checkpoint, it is
    compressed and supports column pruning.
    """
    spark = df.sparkSession
    step_dir = _step_folder.get()
    path = (
        f"{step_dir}/{unique_name(label)}"
        if step_dir
        else new_scratch_path(spark, label)
    )
    with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_TEMP_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of ``compute`` with :func:`stored`, then delete the intermediate tables it wrote."""
    scratch_dir = StoragePath(spark, new_scratch_path(spark, f"{label}_work"))
    token = _step_folder.set(scratch_dir.path)
    try:
        with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df = compute()
    finally:
        _step_folder.reset(token)
    result = stored(df, label)
    scratch_dir.discard()
    return result


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``func`` to each pair of groups. Group sizes must be bounded."""
    # When both sides come from the same table, Spark prunes the right side's columns unless they are re-aliased.
    aliased_right = right.select([col(name).alias(name) for name in right.columns])
    cogrouped = left.groupBy(*keys).cogroup(aliased_right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


@dataclass(frozen=True)
class TaskFolder:
    """A shared directory that tasks access directly through Arrow file systems."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TaskFolder:
        """Return the directory at ``path``, resolved as Spark would resolve it."""
        return cls(StoragePath(spark, path).absolute())

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing, without automatic compression."""
        filesystem, path = self._resolved
        filesystem.create_dir(path)
        return filesystem.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._resolved
        return filesystem.open_input_file(f"{path}/{name}")

    @cached_property
    def _resolved(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self.uri.partition(":")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        )


def _iter_source_files(package: Any, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
