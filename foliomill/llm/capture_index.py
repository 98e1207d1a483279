"""A two-level index that maps URLs to the archive records that captured them.

Each index line starts with a URL key whose host is reversed, so pages from the same site sort together. Spark
range-partitions and sorts the lines. Each partition is written as a file of compressed blocks, plus a sparse index
of each block's first line and byte range. A lookup binary-searches the sparse index, reads only the matching block,
and binary-searches within it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import string
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foliomill.llm.runtime import TaskFolder, prepare_workers
from foliomill.llm.texts import sanitize_utf8

CAPTURES_SCHEMA = "file string, offset long, length long"
_MAX_KEY_LENGTH = 512
# Sorts after any character that can appear in an index line.
_KEY_UPPER_BOUND = "\x7f"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(?P<host>[^/?#]*?)(?P<port>:\d+)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#|\Z)"
)


def percent_encode_url(url: str) -> str:
    """Percent-encode spaces and any characters outside printable ASCII."""
    return quote(url, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """``https://www.Example.org/a?z=1&b=2#top`` becomes ``org,example)/a?b=2&z=1``. Null counts as empty.

    Keys are printable ASCII without spaces. The tail of a very long one is replaced by a digest.
    """
    host, port, path, query = _URL_PATTERN.match(
        percent_encode_url(url or "").lower()
    ).groups("")
    site = ",".join(reversed(host.split("."))) + (
        "" if port in (":80", ":443") else port
    )
    key = f"{site}){path or '/'}{'?' if query else ''}{'&'.join(sorted(query.split('&')))}"
    return (
        key
        if len(key) <= _MAX_KEY_LENGTH
        else key[:_MAX_KEY_LENGTH] + hashlib.sha1(key.encode()).hexdigest()
    )


def format_index_line(
    url: str | None, page_id: int | None, file: str, offset: int, length: int
) -> str:
    """Format the index line for one archive record."""
    return (
        f"{url_key(url)} {'-' if page_id is None else page_id} {file} {offset} {length}"
    )


def write_index(lines: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Write a new sorted index from a materialized table whose ``line`` column holds :func:`format_index_line` values.

    Range partitioning uses the whole line, so the captures of a hot URL can span several partitions. Only partitions
    listed in the ``parts`` manifest belong to the index; failed tasks may leave orphaned files.
    """
    prepare_workers(lines.sparkSession)
    index_dir = TaskFolder.at(lines.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_iter = (line for batch in batches for line in batch["line"].to_pylist())
        if not (block := list(islice(line_iter, block_lines))):
            return
        part_name = uuid.uuid4().hex
        first_line = block[0]
        sparse_index = []
        with index_dir.create(f"{part_name}.cdx.gz") as data_file:
            while block:
                offset, length = data_file.tell(), data_file.write(
                    gzip.compress("\n".join([*block, ""]).encode(), 6)
                )
                sparse_index.append(f"{block[0]}\t{offset}\t{length}\n")
                last_line, block = block[-1], list(islice(line_iter, block_lines))
        with index_dir.create(f"{part_name}.idx") as index_file:
            index_file.write("".join(sparse_index).encode())
        yield pa.record_batch(
            {"first": [first_line], "last": [last_line], "part": [part_name]}
        )

    sorted_lines = (
        lines.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    sorted_lines.mapInArrow(
        write_partition, "first string, last string, part string"
    ).write.parquet(f"{folder}/parts")


def find_captures(requests: DataFrame, folder: str) -> DataFrame:
    """Return the distinct ``file``, ``offset`` and ``length`` of the captures matching any row of ``requests``.

    Requests match on ``url`` and ``page_id``, or on ``url`` alone if the id is null. Unknown URLs return no rows.
    Only the partition manifest is collected to the driver; it has one row per task that wrote the index.
    """
    spark = requests.sparkSession
    prepare_workers(spark)
    index_dir = TaskFolder.at(spark, folder)
    manifest = (
        spark.read.parquet(f"{folder}/parts").toArrow().sort_by("first").to_pydict()
    )

    def route_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lookups = []
            for url, page_id in zip(
                batch["url"].to_pylist(), batch["page_id"].to_pylist(), strict=True
            ):
                prefix = (
                    f"{url_key(url)} "
                    if page_id is None
                    else f"{url_key(url)} {page_id} "
                )
                part_range = slice(
                    bisect_left(manifest["last"], prefix),
                    bisect_left(manifest["first"], prefix + _KEY_UPPER_BOUND),
                )
                lookups += [
                    {"part": part, "prefix": prefix}
                    for part in manifest["part"][part_range]
                ]
            if lookups:
                yield pa.RecordBatch.from_pylist(lookups)

    def search_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_partition = lru_cache(maxsize=1)(
            lambda name: _IndexPartition(index_dir, name)
        )
        lookups = (
            pair
            for batch in batches
            for pair in zip(*batch.to_pydict().values(), strict=True)
        )
        matches = (
            line.split(" ")[2:]
            for part, prefix in lookups
            for line in open_partition(part).lines_from(prefix)
        )
        while chunk := list(islice(matches, 10_000)):
            names, offsets, lengths = map(pa.array, zip(*chunk, strict=True))
            yield pa.record_batch(
                {
                    "file": names,
                    "offset": offsets.cast("int64"),
                    "length": lengths.cast("int64"),
                }
            )

    sanitized_requests = requests.select(
        sanitize_utf8("url").alias("url"), col("page_id").cast("long")
    )
    routed_requests = sanitized_requests.mapInArrow(
        route_requests, "part string, prefix string"
    ).distinct()
    # Sort the requests so that a task reads each block only once.
    sorted_requests = routed_requests.repartitionByRange(
        "part", "prefix"
    ).sortWithinPartitions("part", "prefix")
    return sorted_requests.mapInArrow(search_partitions, CAPTURES_SCHEMA).distinct()


class _IndexPartition:
    """Reader for one index partition. Keeps the sparse index in memory and caches the most recently used blocks."""

    def __init__(self, index_dir: TaskFolder, name: str) -> None:
        with index_dir.open(f"{name}.idx") as index_file:
            entries = [
                line.split("\t") for line in index_file.read().decode().splitlines()
            ]
        self._files, self._name = index_dir, name
        self._firsts = [first_line for first_line, _, _ in entries]
        self._ranges = [(int(length), int(offset)) for _, offset, length in entries]
        self._block = lru_cache(maxsize=2)(self._read_block)

    def lines_from(self, prefix: str) -> Iterator[str]:
        """Yield the lines that start with ``prefix``."""
        for block_id in range(
            max(bisect_left(self._firsts, prefix) - 1, 0),
            bisect_left(self._firsts, prefix + _KEY_UPPER_BOUND),
        ):
            lines = self._block(block_id)
            yield from lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _KEY_UPPER_BOUND
                )
            ]

    def _read_block(self, block_id: int) -> list[str]:
        with self._files.open(f"{self._name}.cdx.gz") as data_file:
            return (
                gzip.decompress(data_file.read_at(*self._ranges[block_id]))
                .decode()
                .splitlines()
            )
