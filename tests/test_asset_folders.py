"""Tests for writing and reading the many small files of tables partitioned by asset."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    struct,
    timestamp_micros,
    to_json,
)

from foliomill import RefinedTable, refine
from foliomill.plans import refining
from foliomill.session import using_settings
from foliomill.sinks import small_files
from foliomill.sinks.partitioned import PartitionedFolder, WriteMetrics
from foliomill.sources.tables import RAW_PORTFOLIO_SCHEMA, RAW_QUOTES_SCHEMA
from foliomill.workspace import unique_name
from tests.building import (
    add_parquet_file,
    at,
    make_price_bar,
    list_data_files,
    make_date,
    make_df,
    member,
    make_portfolio_df,
)
from tests.comparing import assert_rows_equal, assert_results_equal, plan_of
from tests.hostile import EDGE_CASE_CODES

SCHEMA = "value int, day date, code string"


@pytest.fixture
def folder(spark, tmp_path):
    return PartitionedFolder(spark, str(tmp_path / "100% ours"), ["day", "code"])


@pytest.fixture
def asset_table(spark, tmp_path):
    return RefinedTable(spark, str(tmp_path), unique_name("refined"), by_asset=True)


def test_small_file_writer_matches_spark_partition_layout_and_rows(
    spark, tmp_path, folder
):
    # Synthetic codes covering every character that may need escaping in a partition path.
    codes = [
        *EDGE_CASE_CODES,
        None,
        "",
        "Ç😀",
        *[f"a{chr(code_point)}" for code_point in range(1, 128)],
    ]
    df = make_df(
        spark,
        SCHEMA,
        [(value, make_date(1), code) for code in codes for value in (1, None)],
    )
    df = df.withColumns({"moment": timestamp_micros("value"), "parts": struct("value")})
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert folder.append(df) == WriteMetrics(
            2 * len(codes), frozenset({make_date(1)})
        )
    df.coalesce(1).write.partitionBy("day", "code").parquet(str(tmp_path / "plain"))

    actual_partitions, expected_partitions = (
        [file.parts[-3:-1] for file in list_data_files(tmp_path / name)]
        for name in ("100% ours", "plain")
    )
    assert sorted(actual_partitions) == sorted(expected_partitions)
    assert sorted(folder.location.child_names()) == ["_SUCCESS", f"day={make_date(1)}"]
    assert_results_equal(
        folder.read().drop("parts"),
        df.select("value", "moment", "day", expr("nullif(code, '') AS code")),
    )
    assert folder.read().schema == spark.read.parquet(str(tmp_path / "plain")).schema


def test_failed_small_file_write_leaves_no_partial_output(spark, tmp_path, folder):
    folder.append(make_df(spark, SCHEMA, [(1, make_date(1), "A")]))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises((Py4JJavaError, PySparkException), match="too long"):
        folder.append(
            make_df(
                spark,
                SCHEMA,
                [
                    (2, make_date(1), "A"),
                    (3, make_date(1), "B"),
                    (4, make_date(1), "C" * 300),
                ],
            )
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_small_file_commit_is_idempotent(spark, monkeypatch, folder):
    original_move = small_files._move_into_place
    monkeypatch.setattr(
        small_files,
        "_move_into_place",
        lambda *args: [original_move(*args), original_move(*args)],
    )
    rows = [(1, make_date(1), "A"), (2, make_date(2), "B")]
    folder.append(make_df(spark, SCHEMA, rows))
    assert_rows_equal(folder.read(), rows)


def test_small_file_writes_are_balanced_across_cores(spark, tmp_path, folder):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(200 * n_cores).select(
        "id", lit(make_date(1)).alias("day"), col("id").cast("string").alias("code")
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(n_cores + 1)}):
        folder.append(df)
    # Files written by the same task share a file name.
    files_per_task = sorted(
        Counter(file.name for file in list_data_files(tmp_path)).values(), reverse=True
    )
    assert (
        sum(files_per_task) == 200 * n_cores
        and files_per_task[0] < 300
        and sum(files_per_task[n_cores:]) < 0.05 * sum(files_per_task)
    )


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


@pytest.fixture
def codes(spark):
    """Yield more codes than cores, with the session configured for one input split per file."""
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        yield [f"C{i}" for i in range(3 * spark.sparkContext.defaultParallelism)]


def test_published_table_scan_limits_tasks_and_lookup_prunes_partitions(
    spark, tmp_path, asset_table, codes
):
    for day in (3, 4):
        asset_table.append(
            refine(make_portfolio_df(spark, map(member, codes)), at(day))
        )
    for df in (asset_table.read(), asset_table.stored([make_date(3), make_date(4)])):
        assert (
            df.count() == 2 * len(codes)
            and count_nonempty_partitions(df) <= spark.sparkContext.defaultParallelism
        )
    for file in list_data_files(
        tmp_path / f"partition_date={make_date(3)}" / "partition_acao=C1"
    ):
        file.write_text("damaged on purpose for the test")
    assert asset_table.read().filter("partition_acao = 'C0'").count() == 2


@pytest.mark.parametrize(
    "query",
    [
        refining.refine_drifting_files,
        refining.refine_portfolio,
        refining.refine_quotes,
    ],
)
def test_refine_avoids_per_asset_hadoop_writers_and_tasks(
    spark, tmp_path, codes, query
):
    add_parquet_file(
        tmp_path / "raw_portfolio.parquet", RAW_PORTFOLIO_SCHEMA, map(member, codes)
    )
    add_parquet_file(
        tmp_path / "raw_portfolio_typed.parquet",
        "cod string, asset string, type string",
        map(member, codes),
    )
    add_parquet_file(
        tmp_path / "raw_quotes.parquet",
        RAW_QUOTES_SCHEMA,
        [make_price_bar(cod, 1.0) for cod in codes],
    )
    result_df = query(spark, str(tmp_path))
    assert_rows_equal(result_df.select("partition_acao"), [(cod,) for cod in codes])
    assert count_nonempty_partitions(result_df) <= spark.sparkContext.defaultParallelism
    assert (
        "arrow"
        in pq.read_metadata(result_df.select(input_file_name()).first()[0]).created_by
    )


@pytest.fixture
def many_folders(monkeypatch):
    """Force every table onto the read path for highly partitioned tables, with a small batch size."""
    monkeypatch.setattr(small_files, "MAX_SCANNED_FOLDERS", 0)
    monkeypatch.setattr(small_files, "_ROWS_PER_BATCH", 3)


def assert_matches_table(actual_df, table):
    assert actual_df.schema == table.read().schema
    assert_results_equal(
        *[
            df.select(to_json(struct("*")).alias("row"))
            for df in (actual_df, table.read())
        ]
    )


def test_executor_side_read_matches_sql_scan(
    spark, tmp_path, asset_table, many_folders
):
    # Synthetic codes covering every character that may need escaping in a partition path.
    codes = [
        *EDGE_CASE_CODES,
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    raw_df = make_portfolio_df(
        spark, [*map(member, codes), *[member("A", asset=str(i)) for i in range(10)]]
    )
    old_schema_df = (
        refine(raw_df, at(3, 8))
        .withColumnRenamed("segmento", "SEGMENTO")
        .withColumn("dropped", lit(1))
    )
    old_schema_df.write.mode("append").partitionBy(
        "partition_date", "partition_acao"
    ).parquet(str(tmp_path))
    for day in (3, 3, 4):
        asset_table.append(refine(raw_df, at(day), foldable=True))
    partition_dir = tmp_path / f"partition_date={make_date(4)}"
    for name, text in {
        "_note": "x",
        ".hidden": "x",
        "a._COPYING_": "x",
        "empty.parquet": "",
    }.items():
        (partition_dir / "partition_acao=A" / name).write_text(text)
    add_parquet_file(
        partition_dir / "partition_acao=UNREGISTERED", "cod string", [("UNREGISTERED",)]
    )

    result_df = asset_table.read_all()
    assert (
        "FileScan" not in plan_of(result_df) and result_df.count() == 4 * raw_df.count()
    )
    assert_matches_table(result_df, asset_table)


def test_reads_partition_paths_escaped_by_other_tools(
    spark, tmp_path, asset_table, many_folders
):
    add_parquet_file(
        tmp_path / f"partition_date={make_date(3)}" / "partition_acao=A%20B",
        "cod string",
        [("A B",)],
    )
    asset_table.append(refine(make_portfolio_df(spark, [member("C")]), at(3)))
    assert_rows_equal(
        asset_table.read_all().select("cod", "partition_acao"),
        [("A B", "A B"), ("C", "C")],
    )


def test_corrupt_asset_file_raises_error_with_file_name(
    spark, tmp_path, asset_table, many_folders
):
    asset_table.append(refine(make_portfolio_df(spark, [member("A")]), at(3)))
    [file] = list_data_files(tmp_path)
    file.write_text("damaged on purpose for the test")
    with pytest.raises((Py4JJavaError, PySparkException), match=file.name):
        asset_table.read_all().collect()


@pytest.mark.parametrize(
    "query",
    [
        refining.refine_drifting_files,
        refining.refine_portfolio,
        refining.refine_quotes,
    ],
)
def test_refine_with_many_assets_avoids_driver_side_scan_planning(
    spark, request, hostile_dir, query
):
    expected_df = query(spark, hostile_dir)
    request.getfixturevalue("many_folders")
    actual_df = query(spark, hostile_dir)
    assert "FileScan" in plan_of(expected_df) and "FileScan" not in plan_of(actual_df)
    assert actual_df.schema == expected_df.schema
    assert_results_equal(actual_df, expected_df)
