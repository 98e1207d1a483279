"""Read fetched documents from plain JSON files saved by any download tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, try_validate_utf8, xxhash64

from foliomill.functions.times import to_timestamp_ntz


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one fetch record for each ``.json`` file under ``path``.

    The index code is the file name up to the first underscore or dot: ``IDX_20250102.json`` yields
    ``IDX``. The fetch timestamp is the file's modification time.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .load(path)
    )
    return files_df.select(
        xxhash64("path", "modificationTime").alias("fetch_id"),
        regexp_extract("path", r"/([^/_.]*)[^/]*$", 1).alias("index_code"),
        to_timestamp_ntz(col("modificationTime")).alias("fetched_at"),
        lit(200).alias("http_status"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )
