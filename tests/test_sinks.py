"""Tests for partitioned writes, catalog registration and query result exports."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, date_add, lit, when

from foliomill import RefinedTable, refine
from foliomill.session import using_settings
from foliomill.sinks.partitioned import (
    PartitionedFolder,
    WriteMetrics,
    make_day_partitioned_folder,
)
from foliomill.sinks.results import export_results
from foliomill.sinks.sharded import APPENDS_SETTING, SHARDS_SETTING, ShardedFolder
from tests.building import (
    list_data_files,
    make_date,
    make_df,
    member,
    make_portfolio_df,
)
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.failing import Stopped, stopped_at
from tests.hostile import EDGE_CASE_CODES, EDGE_CASE_NAMES

SCHEMA = "value int, day date"
RUN_TIMESTAMP = datetime(2025, 5, 19, 12)


@pytest.fixture
def folder(spark, tmp_path):
    folder = PartitionedFolder(spark, str(tmp_path), ["day"])
    metrics = folder.append(
        make_df(
            spark, SCHEMA, [(1, make_date(1)), (2, make_date(2)), (3, make_date(3))]
        )
    )
    assert metrics == WriteMetrics(
        3, frozenset({make_date(1), make_date(2), make_date(3)})
    )
    return folder


def test_replace_affects_only_written_and_listed_partitions(spark, folder, tmp_path):
    unchanged_files = list_data_files(tmp_path / f"day={make_date(3)}")
    folder.replace(
        make_df(spark, SCHEMA, [(9, make_date(1))]),
        covering=[make_date(2), make_date(8)],
    )
    assert_rows_equal(folder.read(), [(9, make_date(1)), (3, make_date(3))])
    assert unchanged_files <= list_data_files(tmp_path)


def test_next_writer_recovers_rewrite_interrupted_after_delete(spark, folder):
    with stopped_at(PartitionedFolder, "_replace"), pytest.raises(Stopped):
        folder.rewrite(
            folder.read(only=[make_date(1)]).withColumn("value", col("value") + 10),
            covering=[make_date(2)],
        )
    folder.clear([make_date(1)])
    folder.finish_rewrites()
    assert_rows_equal(folder.read(), [(11, make_date(1)), (3, make_date(3))])

    folder.replace(make_df(spark, SCHEMA, [(12, make_date(1))]))
    folder.finish_rewrites()
    assert_rows_equal(folder.read(), [(12, make_date(1)), (3, make_date(3))])


def test_writes_one_file_for_small_partition_and_splits_skewed_partition(
    spark, tmp_path
):
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn(
        "day", when(col("id") % 1000 == 0, 1).otherwise(2)
    )
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    ):
        PartitionedFolder(spark, str(tmp_path), ["day"]).append(skewed_df)
    assert len(list_data_files(tmp_path / "day=1")) == 1
    assert len(list_data_files(tmp_path / "day=2")) > 2


def test_input_with_many_splits_is_written_without_repartitioning(spark, tmp_path):
    num_splits = spark.sparkContext.defaultParallelism
    date_col = date_add(lit(make_date(1)), (col("id") % 2).cast("int"))
    raw_df = spark.range(0, 10 * num_splits, 1, num_splits).withColumn(
        "data_particao", date_col
    )
    sink = make_day_partitioned_folder(raw_df, str(tmp_path))
    assert sink.append(raw_df) == WriteMetrics(
        10 * num_splits, frozenset({make_date(1), make_date(2)})
    )
    assert len(list_data_files(tmp_path)) == 2 * num_splits
    assert_results_equal(sink.read(), raw_df)


def test_sharded_folder_preserves_shard_count_and_compacts_at_append_threshold(
    spark, tmp_path
):
    def merge_keys(keys_df, num_shards):
        with using_settings(
            spark, {SHARDS_SETTING: str(num_shards), APPENDS_SETTING: "3"}
        ):
            folder = ShardedFolder(spark, str(tmp_path), ["id"])
            folder.absorb(
                keys_df.withColumn("shard", folder.shard_of("id")),
                lambda df: df.distinct(),
            )
        return folder.read()

    merge_keys(spark.range(100), num_shards=5)
    files_before = list_data_files(tmp_path)
    assert merge_keys(spark.range(1), num_shards=3).distinct().count() == 100
    assert len(files_before) == 5 and files_before < list_data_files(tmp_path)
    assert merge_keys(spark.range(1), num_shards=3).count() == 100
    assert len(files_before & list_data_files(tmp_path)) == 4


def test_published_table_is_external_and_partitioned_with_column_comments(
    spark, tmp_path
):
    refined_df = refine(
        make_portfolio_df(spark, [member(code) for code in EDGE_CASE_CODES]),
        RUN_TIMESTAMP,
    )
    table = RefinedTable(spark, str(tmp_path / "it's here"), "published", by_asset=True)
    table.append(refined_df)
    assert_results_equal(table.read(), refined_df)

    columns = spark.catalog.listColumns("published")
    assert all(column.description for column in columns)
    partition_columns = [
        (column.name, column.dataType) for column in columns if column.isPartition
    ]
    assert partition_columns == [
        ("partition_date", "date"),
        ("partition_acao", "string"),
    ]
    assert spark.catalog.getTable("published").tableType == "EXTERNAL"
    properties = dict(spark.sql("SHOW TBLPROPERTIES published").collect())
    assert properties == {
        "classification": "parquet",
        "compressionType": "snappy",
        "typeOfData": "file",
    }
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(tmp_path)
    } == {"SNAPPY"}


def test_table_can_be_republished_from_existing_files(spark, tmp_path):
    refined_df = refine(make_portfolio_df(spark, [member("0012")]), RUN_TIMESTAMP)
    with pytest.raises(FileNotFoundError):
        RefinedTable(spark, str(tmp_path)).publish()
    RefinedTable(spark, str(tmp_path), "first_name", by_asset=True).append(refined_df)
    files_before = list_data_files(tmp_path)
    republished_table = RefinedTable(spark, str(tmp_path), "second_name")
    republished_table.publish()
    republished_table.publish()
    assert_results_equal(republished_table.read(), refined_df)
    assert list_data_files(tmp_path) == files_before


def test_table_preserves_partition_layout(spark, tmp_path):
    refined_df = refine(make_portfolio_df(spark, [member("A")]), RUN_TIMESTAMP)
    RefinedTable(spark, str(tmp_path), "laid_out", by_asset=True).append(refined_df)
    with pytest.raises(ValueError, match="with asset folders"):
        RefinedTable(spark, str(tmp_path), by_asset=False)
    table = RefinedTable(spark, str(tmp_path), "laid_out")
    table.replace_days(refined_df.limit(0), [RUN_TIMESTAMP.date()])
    assert table.read().isEmpty() and spark.sql("SHOW PARTITIONS laid_out").isEmpty()
    RefinedTable(spark, str(tmp_path), "laid_out").replace_days(refined_df)
    assert [file.parent.name for file in list_data_files(tmp_path)] == [
        "partition_acao=A"
    ]


def test_catalog_errors_propagate_and_managed_table_is_not_dropped(spark, tmp_path):
    refined_df = refine(make_portfolio_df(spark, [member("A")]), RUN_TIMESTAMP)
    with pytest.raises(AnalysisException, match="no_such_database"):
        RefinedTable(spark, str(tmp_path), "no_such_database.refined").append(
            refined_df
        )
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        RefinedTable(spark, str(tmp_path), "managed").publish()
    assert spark.table("managed").count() == 3


def test_export_round_trips_and_rerun_overwrites_only_its_own_output(spark, tmp_path):
    texts = [
        *EDGE_CASE_NAMES,
        '"',
        '""',
        "#note",
        "\\N",
        "null",
        "tab\t",
        "\r",
        "ends with \\",
    ]
    expected_df = make_df(
        spark,
        "text string, number double, day date",
        [(text, 0.1 + 0.2, make_date(1)) for text in texts],
    )
    expected_df.createOrReplaceTempView("answer")
    other_export_df = export_results(
        spark, "SELECT :value AS value", str(tmp_path), parameters={"value": 5}
    )
    for _ in range(2):
        assert_results_equal(
            export_results(spark, "SELECT * FROM answer", str(tmp_path), name="odd"),
            expected_df,
        )
    assert_rows_equal(other_export_df, [(5,)])
    assert all(
        file.read_text().startswith("text,number,day\n")
        for file in tmp_path.glob("odd.answer/*.csv")
    )
    with pytest.raises(ValueError, match="name"):
        export_results(spark, "SELECT 1", str(tmp_path), name="../elsewhere")
