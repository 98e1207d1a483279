"""Locate vocabulary files and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from foliomill.llm.runtime import prepare_workers
from foliomill.storage import StoragePath


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def broadcast_vocabulary(path: str, max_bytes: int = 64 << 20) -> Broadcast[bytes]:
    """Broadcast a file's content to the executors. A path without a scheme is local to the driver."""
    spark = SparkSession.active()
    prepare_workers(spark)
    content = (
        StoragePath(spark, path).read_bytes()
        if "://" in path
        else Path(path).read_bytes()
    )
    if len(content) > max_bytes:
        raise ValueError(
            f"{path} has more than {max_bytes} bytes, too many for a vocabulary"
        )
    return spark.sparkContext.broadcast(content)
