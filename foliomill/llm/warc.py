"""Read and write WARC 1.1 archives of web pages on the executors.

Each record is a separate gzip member, so readers can use :mod:`foliomill.llm.capture_index` to seek directly to its
byte range. Duplicate payloads are stored once; the other pages are written as revisit records.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foliomill.llm import capture_index
from foliomill.llm.runtime import TaskFolder, prepare_workers, stored
from foliomill.llm.texts import sanitize_utf8
from foliomill.operators.groups import join_lookup, broadcast_if_small
from foliomill.storage import StoragePath

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES, _READ_BYTES = 8 << 20, 4 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_records: int = 100_000,
    block_lines: int = 1000,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and index the records.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it. Rows that share that id are also responses, and null ids sort first. A null
    ``url`` or ``html`` is treated as empty. Each task attempt writes its own files, and only files from successful
    attempts are indexed.
    """
    spark = pages.sparkSession
    if StoragePath(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    prepare_workers(spark)
    records_folder = TaskFolder.at(spark, f"{folder}/records")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", sha1("payload"))
    by_digest = df.where(octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    canonical_page = F.max(
        struct(col("page_id").alias("refers_to"), col("url").alias("refers_to_url"))
    )
    duplicates = by_digest.agg(
        canonical_page.alias("last"), count("*").alias("pages")
    ).where(col("pages") > 1)
    records = join_lookup(
        df,
        broadcast_if_small(duplicates.select("digest", "last.*")),
        ["digest"],
        "left",
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            lines = []
            with records_folder.create(filename) as archive:
                for page in chain([first_page], islice(page_iter, file_records - 1)):
                    offset, length = archive.tell(), archive.write(
                        gzip.compress(format_record(page, date), 3)
                    )
                    lines.append(
                        capture_index.format_index_line(
                            page["url"], page["page_id"], filename, offset, length
                        )
                    )
            yield pa.record_batch({"line": lines})

    index_lines = stored(records.mapInArrow(write_files, "line string"), "captures")
    capture_index.write_index(index_lines, f"{folder}/index", block_lines)


def read_records(requests: DataFrame, folder: str) -> DataFrame:
    """Look up the requested ``url`` and ``page_id`` pairs in the index and read their records by byte range.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``refers_to_url``, the ``digest`` from the record
    header, and ``payload``, which is null for revisits. Each record is returned once, even if requested repeatedly. A
    null id matches all captures of its URL. URL characters outside printable ASCII are returned percent-encoded.
    """
    spark = requests.sparkSession
    records_folder = TaskFolder.at(spark, f"{folder}/records")

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for filename, captures in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            with records_folder.open(filename) as archive:
                for capture in captures:
                    record = gzip.decompress(
                        archive.read_at(capture["length"], capture["offset"])
                    )
                    records.append(parse_record(record))
                    if (batch_bytes := batch_bytes + len(record)) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    # A capture row is only a few bytes but expands to a full page, so Spark must not coalesce these partitions by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    captures = capture_index.find_captures(requests, f"{folder}/index")
    partitioned = captures.repartition(
        num_partitions, "file", floor(col("offset") / _READ_BYTES)
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_ranges, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's ``columns`` from the response with the same ``digest``, or with nulls if there is none.

    The columns may be the payload itself or values derived from it, which are cheaper to shuffle.
    """
    records = stored(records, "records")
    responses = records.where(col("record_type") == RESPONSE)
    originals = responses.select("digest", *columns).dropDuplicates(["digest"])
    revisits = join_lookup(
        records.where(col("record_type") == REVISIT).drop(*columns),
        originals,
        ["digest"],
        "left",
    )
    return responses.unionByName(revisits)


def format_record(page: dict[str, Any], date: str) -> bytes:
    """Serialise a page as a WARC record: a revisit if ``refers_to`` points to another page, otherwise a response."""
    is_revisit = page["refers_to"] not in (None, page["page_id"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": capture_index.percent_encode_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": capture_index.percent_encode_url(
                page["refers_to_url"]
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse one uncompressed record into the columns returned by :func:`read_records`."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("these bytes are not one whole WARC record")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
    return {
        "page_id": page_id,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "refers_to_url": fields.get("warc-refers-to-target-uri"),
        "digest": base64.b32decode(
            fields["warc-payload-digest"].removeprefix("sha1:")
        ).hex(),
        "payload": None if fields["warc-type"] == REVISIT else payload,
    }
