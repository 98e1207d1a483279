"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foliomill.session import using_settings


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def plan_of(result: DataFrame) -> str:
    """Return a DataFrame's untruncated physical plan with expression IDs removed."""
    with using_settings(
        result.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        with redirect_stdout(StringIO()) as output:
            result.explain()
    return re.sub(r"#\d+L?", "", output.getvalue())


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has exactly the expected rows, including duplicates. Timestamps are naive UTC."""
    actual = _as_arrow(result)
    expected_rows = [
        dict(zip(actual.schema.names, row, strict=True)) for row in expected
    ]
    assert_results_equal(actual, pa.Table.from_pylist(expected_rows, actual.schema))


def assert_results_equal(
    result: DataFrame | pa.Table, expected_result: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same column names, types and rows."""
    actual = _sort_table(_as_arrow(result))
    expected = _sort_table(_as_arrow(expected_result))
    assert (
        actual.schema == expected.schema
    ), f"columns differ:\n{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}: {_preview_rows(actual, 0, 8)}"
    for name in actual.schema.names:
        mismatches = np.flatnonzero(~_equality_mask(actual[name], expected[name]))
        assert (
            not mismatches.size
        ), f"{name} differs {mismatches.size}x: {_preview_rows(actual, mismatches[0])} != {_preview_rows(expected, mismatches[0])}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sort_table(table: pa.Table) -> pa.Table:
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in floats_last])


def _equality_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return nulls_match & np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-11, equal_nan=True
        )
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()


def _preview_rows(table: pa.Table, start: int, count: int = 1) -> list[dict]:
    return table.slice(start, count).to_pylist()
