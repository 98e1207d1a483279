"""Incrementally refine new raw files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from foliomill.functions.times import to_timestamp_ntz
from foliomill.operators.refine import RUN_TIME, refine, refine_input
from foliomill.sinks.refined import RefinedTable
from foliomill.sources.notifications import get_dispatch_decisions
from foliomill.sources.raw_zone import read_files_by_schema
from foliomill.streaming.runner import for_each_batch


def refine_new_files(
    raw_stream: DataFrame, table: RefinedTable, checkpoint_dir: str
) -> None:
    """Refine each micro-batch of new files as a separate run, append the output and register its partitions.

    The batch timestamp is used as the run time. Spark logs it before the batch starts and reuses it on replay,
    which lets the table detect rows that were already written.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        if run_time := _get_run_timestamp(batch):
            table.append_batch(refine(batch, run_time, foldable=True), run_time.date())

    for_each_batch(
        refine_input(raw_stream).withColumn(RUN_TIME, current_timestamp()),
        write_batch,
        checkpoint_dir,
    )


def refine_new_drifting_files(
    file_stream: DataFrame, table: RefinedTable, checkpoint_dir: str
) -> None:
    """Like :func:`refine_new_files`, but take a stream of file names and read each file with its own schema."""

    def write_batch(files: DataFrame, _batch_id: int) -> None:
        raw_dfs = read_files_by_schema(files)
        if not all(df.isEmpty() for df in raw_dfs):
            run_time = _get_run_timestamp(files)
            table.append_batch(
                refine(raw_dfs, run_time, foldable=True), run_time.date()
            )

    for_each_batch(
        file_stream.withColumn(RUN_TIME, current_timestamp()),
        write_batch,
        checkpoint_dir,
    )


def run_when_notified(
    notification_stream: DataFrame, run_job: Callable[[], object], checkpoint_dir: str
) -> None:
    """Call ``run_job`` (e.g. a refine job above) for each micro-batch containing a raw file notification.

    If the job fails, the batch is not committed and its notifications are reprocessed on the next call.
    """

    def dispatch_batch(batch: DataFrame, _batch_id: int) -> None:
        if (
            not get_dispatch_decisions(batch)
            .filter(col("outcome") == "started")
            .isEmpty()
        ):
            run_job()

    for_each_batch(notification_stream, dispatch_batch, checkpoint_dir)


def _get_run_timestamp(batch: DataFrame) -> datetime | None:
    """Return the run timestamp shared by all rows in the batch, or None if the batch is empty."""
    row = batch.select(to_timestamp_ntz(col(RUN_TIME))).first()
    return row and row[0]
