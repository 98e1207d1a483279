"""Tests for recursive raw file lookup and partition column discovery on any Spark-supported file system."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from foliomill import land
from foliomill.sources import raw_zone
from tests.building import add_parquet_file, make_arrow_table

TOTAL_COLUMNS = ["cod", "tipo_acao", "peso_total_carteira"]
DIRECTORY_LAYOUTS = {
    "partitioned": ["cod=0012/type=ON", "cod=0012/type=PN/batch 1"],
    "among plain folders": ["2025/cod=0012/type=ON", "cod=0012/old/type=PN"],
}


def test_reads_all_files_and_collects_one_row_per_schema(spark, tmp_path):
    string_table = make_arrow_table("cod string, part string", [("A", "1")])
    for i in range(2000):
        (folder := tmp_path / f"lot {i % 4}").mkdir(exist_ok=True)
        pq.write_table(string_table, folder / f"file {i}.parquet")
    add_parquet_file(tmp_path / "lot 0", "cod string, part double", [("A", 2.0)])
    add_parquet_file(
        tmp_path / "lot 1" / "inner", "cod string, part string", [("A", "1")]
    )

    df_class = type(spark.range(0))
    original_collect = type(spark.range(0)).collect
    collected_rows = []
    with patch.object(
        df_class,
        "collect",
        lambda df: collected_rows.extend(rows := original_collect(df)) or rows,
    ):
        schema_dfs = raw_zone.read_folder_by_schema(spark, str(tmp_path))
    assert len(collected_rows) == 2 and sorted(df.count() for df in schema_dfs) == [
        1,
        2001,
    ]


def test_large_files_are_grouped_by_footer_schema(spark, tmp_path, monkeypatch):
    add_parquet_file(tmp_path, "cod string", [("A",)])
    add_parquet_file(tmp_path, "cod string", [(str(i),) for i in range(1000)])
    monkeypatch.setattr(raw_zone, "MAX_FETCHED_FILE_BYTES", 2000)
    assert [
        df.count() for df in raw_zone.read_folder_by_schema(spark, str(tmp_path))
    ] == [1001]
