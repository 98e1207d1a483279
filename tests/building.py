"""Builders for small test input tables. All tickers, companies and documents are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliomill.sources import tables

Rows = Iterable[tuple | dict]


def make_date(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-03-01."""
    return date(2025, 2, 28) + timedelta(days=day_number)


def at(
    day_number: int,
    hour: int = 9,
    minute: int = 0,
    second: int = 0,
    microsecond: int = 0,
) -> datetime:
    """Return a timestamp on the given day (see :func:`make_date`)."""
    return datetime.combine(
        make_date(day_number), time(hour, minute, second, microsecond)
    )


def member(
    cod: str | None,
    part: str | None = "1,0",
    on: int = 3,
    hour: int = 9,
    index: str = "IX",
    **other,
) -> dict:
    """Build a raw portfolio row whose fetch and arrival timestamps are both ``hour`` on day ``on``."""
    return {
        "cod": cod,
        "asset": "ACME",
        "type": "ON",
        "segment": "Banks",
        "part": part,
        "theoricalqty": "1.000",
        "data_processamento": at(on, hour),
        "data_particao": make_date(on),
        "index_code": index,
        "source_key": f"data/data_particao={make_date(on)}/{index}.parquet",
        "arrived_at": at(on, hour),
        **other,
    }


def make_price_bar(
    cod: str | None, close: float | None, on: int = 3, hour: int = 18, **other
) -> dict:
    """Build a raw price bar with all four OHLC prices set to ``close``."""
    prices = dict.fromkeys(("prcabert", "prcfchmt", "prcmax", "prcmin"), close)
    audit_columns = {"data_processamento": at(on, hour), "data_particao": make_date(on)}
    return {
        "cod": cod,
        "asset": "ACME",
        "type": "ON",
        **prices,
        "voltot": 100.0,
        **audit_columns,
        **other,
    }


def make_fetch(
    fetch_id: int, *codes: str, on: int = 3, hour: int = 9, index: str = "IX", **other
) -> dict:
    """Build a successful fetch row with one result per ticker code."""
    body = json.dumps(
        {
            "results": [
                {"cod": cod, "asset": "ACME", "type": "ON", "part": "1,5"}
                for cod in codes
            ]
        }
    )
    return {
        "fetch_id": fetch_id,
        "index_code": index,
        "fetched_at": at(on, hour),
        "http_status": 200,
        "body": body,
        **other,
    }


def make_event_record(
    key: str | None,
    sequencer: str | None = "01",
    event: str = "ObjectCreated:Put",
    **other,
) -> dict:
    """Build one record of an S3 event notification."""
    bucket = {"name": other.pop("bucket", "raw")}
    return {
        "eventName": event,
        "s3": {
            "bucket": bucket,
            "object": {"key": key, "sequencer": sequencer, **other},
        },
    }


def make_notification(
    notification_id: int, *records: object, received_at: datetime = at(3), **other
) -> dict:
    """Build a notification row containing the given event records."""
    return {
        "notification_id": notification_id,
        "received_at": received_at,
        "body": json.dumps({"Records": records}),
        **other,
    }


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Uses Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(make_arrow_table(schema, rows), _parse_schema(schema))


def make_portfolio_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a DataFrame from :func:`member` rows."""
    return make_df(spark, tables.RAW_PORTFOLIO_SCHEMA, rows)


def make_quotes_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a DataFrame from :func:`make_price_bar` rows."""
    return make_df(spark, tables.RAW_QUOTES_SCHEMA, rows)


def make_payloads_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a DataFrame from :func:`make_fetch` rows."""
    return make_df(spark, tables.PAYLOADS_SCHEMA, rows)


def notifications(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a DataFrame from :func:`make_notification` rows."""
    return make_df(spark, tables.NOTIFICATIONS_SCHEMA, rows)


def make_run_log_df(
    spark: SparkSession, rows: Iterable[tuple[int, datetime, str]]
) -> DataFrame:
    """Create a run log DataFrame from ``(run_id, started_at, state)`` tuples."""
    return make_df(
        spark,
        tables.RUNS_SCHEMA,
        [(run_id, started_at, None, state, 0) for run_id, started_at, state in rows],
    )


def add_parquet_file(directory: Path, schema: str, rows: Rows) -> None:
    """Write the rows to a new, sequentially numbered Parquet file in a directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        directory / f"{len(list(directory.iterdir())):03}.parquet",
    )


def list_data_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark uses new file names for each write, so a rewrite changes this set."""
    return set(directory.rglob("*.parquet"))


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Create an Arrow table from tuples or dicts using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(_parse_schema(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
