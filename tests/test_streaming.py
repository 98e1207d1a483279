"""Tests that streaming output is unaffected by input order, batching, failures and replays."""

from __future__ import annotations

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foliomill import PORTFOLIO_FEED, RefinedTable, refine_new_files
from foliomill.plans import landing_sql, streams_sql
from foliomill.session import using_settings
from foliomill.sinks.partitioned import PartitionedFolder
from foliomill.sinks.sharded import APPENDS_SETTING, ShardedFolder
from foliomill.sources.tables import (
    DECLARED_SCHEMAS,
    NOTIFICATIONS_SCHEMA,
    stream_file_names,
    stream_folder,
)
from foliomill.streaming.landing import (
    keep_current_members,
    keep_hourly_figures,
    ingest_new_fetches,
)
from foliomill.streaming.notifications import (
    keep_live_objects,
    keep_trigger_bursts,
    request_runs,
)
from foliomill.streaming.refining import refine_new_drifting_files, run_when_notified
from foliomill.streaming.runner import STATE_PARTITIONS_SETTING
from tests.building import (
    add_parquet_file,
    at,
    list_data_files,
    make_notification,
    make_event_record,
)
from tests.comparing import assert_rows_equal, assert_results_equal, connect_duckdb
from tests.failing import stopped_after, stopped_at

RAW_SCHEMA = "cod string, part string"


def land_portfolios(stream, zone_dir, checkpoint_dir):
    return ingest_new_fetches(stream, PORTFOLIO_FEED, zone_dir, checkpoint_dir)


def run(spark, folder, job, schema):
    return job(
        stream_folder(spark, str(folder / "inbox"), schema),
        str(folder / "table"),
        str(folder / "checkpoint"),
    )


def split_into_shuffled_batches(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    Random(8).shuffle(rows)
    return rows[::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        pytest.param(
            land_portfolios,
            "portfolio_payloads",
            landing_sql.LANDED_PORTFOLIOS,
            id="raw zone",
        ),
        pytest.param(
            keep_current_members,
            "raw_portfolio",
            streams_sql.CURRENT_MEMBERS,
            id="members",
        ),
        pytest.param(
            keep_hourly_figures, "raw_portfolio", streams_sql.HOURLY_METRICS, id="hours"
        ),
        pytest.param(
            keep_trigger_bursts,
            "object_notifications",
            streams_sql.TRIGGER_BURSTS,
            id="bursts",
        ),
        pytest.param(
            keep_live_objects,
            "object_notifications",
            streams_sql.LIVE_OBJECTS,
            id="objects",
        ),
    ],
)
def test_out_of_order_and_replayed_micro_batches_match_batch_query(
    spark, hostile_dir, tmp_path, job, source, sql
):
    schema = DECLARED_SCHEMAS[source]
    first_batch, second_batch, third_batch = split_into_shuffled_batches(
        hostile_dir, source
    )
    add_parquet_file(tmp_path / "inbox", schema, first_batch)
    run(spark, tmp_path, job, schema)

    add_parquet_file(tmp_path / "inbox", schema, second_batch)
    with stopped_after(PartitionedFolder, "_write"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run(spark, tmp_path, job, schema)

    add_parquet_file(tmp_path / "inbox", schema, third_batch)
    assert_results_equal(
        run(spark, tmp_path, job, schema),
        connect_duckdb(hostile_dir).sql(sql).to_arrow_table(),
    )


def test_deduplicates_run_requests_across_restarts_and_redeliveries(
    spark, hostile_dir, tmp_path
):
    first_batch, second_batch, third_batch = split_into_shuffled_batches(
        hostile_dir, "object_notifications"
    )
    add_parquet_file(
        tmp_path / "inbox", NOTIFICATIONS_SCHEMA, first_batch + second_batch
    )
    with stopped_after(PartitionedFolder, "replace"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run(spark, tmp_path, request_runs, NOTIFICATIONS_SCHEMA)
    add_parquet_file(
        tmp_path / "inbox", NOTIFICATIONS_SCHEMA, third_batch + first_batch
    )
    requests_df = run(spark, tmp_path, request_runs, NOTIFICATIONS_SCHEMA)
    assert_results_equal(
        requests_df,
        connect_duckdb(hostile_dir).sql(streams_sql.RUN_REQUESTS).to_arrow_table(),
    )


def test_late_trigger_merges_two_bursts(spark, tmp_path):
    def process_triggers(*minutes):
        notifications = [
            make_notification(
                minute,
                make_event_record("data/a.parquet"),
                received_at=at(3, 9, minute),
            )
            for minute in minutes
        ]
        add_parquet_file(tmp_path / "inbox", NOTIFICATIONS_SCHEMA, notifications)
        return run(spark, tmp_path, keep_trigger_bursts, NOTIFICATIONS_SCHEMA)

    assert process_triggers(0, 10).count() == 2
    assert_rows_equal(process_triggers(5), [("raw", "data", at(3), at(3, 9, 10), 3)])


def test_bursts_are_appended_and_replay_after_compaction_is_idempotent(spark, tmp_path):
    def write_trigger(minute):
        trigger = make_notification(
            minute, make_event_record("data/a.parquet"), received_at=at(3, 9, minute)
        )
        add_parquet_file(tmp_path / "inbox", NOTIFICATIONS_SCHEMA, [trigger])

    run_bursts_job = partial(
        run, spark, tmp_path, keep_trigger_bursts, NOTIFICATIONS_SCHEMA
    )
    with using_settings(spark, {APPENDS_SETTING: "3"}):
        write_trigger(0)
        run_bursts_job()
        files_before = list_data_files(tmp_path / "table")
        write_trigger(0)
        assert_rows_equal(run_bursts_job(), [("raw", "data", at(3), at(3), 2)])
        assert files_before < list_data_files(tmp_path / "table")

        write_trigger(4)
        with stopped_after(ShardedFolder, "absorb"), pytest.raises(
            StreamingQueryException
        ):
            run_bursts_job()
        assert len(list_data_files(tmp_path / "table")) == 1
        assert_rows_equal(run_bursts_job(), [("raw", "data", at(3), at(3, 9, 4), 3)])


def test_each_run_refines_only_new_files(spark, tmp_path, table):
    add_parquet_file(tmp_path / "raw", RAW_SCHEMA, [("A", "1")])
    refine = partial(
        refine_new_files, stream_folder(spark, str(tmp_path / "raw"), RAW_SCHEMA), table
    )
    refine(str(tmp_path / "checkpoint"))
    files_before = list_data_files(tmp_path / "refined")
    refine(str(tmp_path / "checkpoint"))
    assert list_data_files(tmp_path / "refined") == files_before

    add_parquet_file(tmp_path / "raw", RAW_SCHEMA, [("A", "2")])
    refine(str(tmp_path / "checkpoint"))
    assert files_before < list_data_files(tmp_path / "refined")
    assert_rows_equal(table.read().select("peso_total_carteira"), [(1.0,), (2.0,)])


@pytest.mark.parametrize("stop", [stopped_at, stopped_after])
def test_files_are_processed_exactly_once_after_failed_run(
    spark, tmp_path, table, stop
):
    add_parquet_file(tmp_path / "raw", RAW_SCHEMA, [("A", "1"), (None, "2")])
    raw_stream = stream_folder(spark, str(tmp_path / "raw"), RAW_SCHEMA)
    with stop(PartitionedFolder, "append"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        refine_new_files(raw_stream, table, str(tmp_path / "checkpoint"))
    add_parquet_file(tmp_path / "raw", RAW_SCHEMA, [("A", "4")])
    refine_new_files(raw_stream, table, str(tmp_path / "checkpoint"))
    assert_rows_equal(
        table.read().select("cod", "peso_total_carteira"),
        [("A", 1.0), (None, 2.0), ("A", 4.0)],
    )


def test_files_with_schema_drift_are_refined_exactly_once_on_replay(
    spark, tmp_path, table
):
    add_parquet_file(tmp_path / "raw" / "day [1]", RAW_SCHEMA, [("A", "1,5")])
    add_parquet_file(
        tmp_path / "raw", "part double, cod string, lot int", [(0.0004, "A", 1)]
    )
    file_stream = stream_file_names(
        spark, str(tmp_path / "raw"), max_files_per_batch=10
    )
    with stopped_after(PartitionedFolder, "append"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        refine_new_drifting_files(file_stream, table, str(tmp_path / "checkpoint"))
    add_parquet_file(tmp_path / "raw", "cod string, part int", [("A", 7)])
    refine_new_drifting_files(file_stream, table, str(tmp_path / "checkpoint"))
    assert_rows_equal(table.read().select("peso_total_carteira"), [(1.5004,), (7.0,)])


def test_only_raw_file_notifications_trigger_runs(spark, tmp_path, table):
    def process_notification(object_key):
        add_parquet_file(
            tmp_path / "inbox",
            NOTIFICATIONS_SCHEMA,
            [make_notification(1, make_event_record(object_key))],
        )
        notification_stream = stream_folder(
            spark, str(tmp_path / "inbox"), NOTIFICATIONS_SCHEMA
        )
        raw_stream = stream_folder(spark, str(tmp_path / "raw"), RAW_SCHEMA)
        refine = partial(
            refine_new_files, raw_stream, table, str(tmp_path / "files done")
        )
        run_when_notified(
            notification_stream, refine, str(tmp_path / "notifications done")
        )

    add_parquet_file(tmp_path / "raw", RAW_SCHEMA, [("A", "1")])
    process_notification("tmp/a.parquet")
    assert not table.days()
    process_notification("data/a.parquet")
    process_notification("data/a.parquet")
    assert table.read().count() == 1


@pytest.mark.parametrize("by_asset", [False, True])
def test_micro_batch_registers_partitions_without_recreating_table(
    spark, tmp_path, by_asset
):
    table = RefinedTable(
        spark, str(tmp_path / "refined rows"), f"growing_{by_asset}", by_asset
    )
    add_parquet_file(tmp_path / "raw", RAW_SCHEMA, [("A", "1")])
    refine = partial(
        refine_new_files, stream_folder(spark, str(tmp_path / "raw"), RAW_SCHEMA), table
    )
    refine(str(tmp_path / "checkpoint"))
    assert table.read().count() == 1
    add_parquet_file(
        tmp_path / "raw", RAW_SCHEMA, [("A", "2"), ("B/'=", "3"), (None, "4")]
    )
    with stopped_at(RefinedTable, "publish"):
        refine(str(tmp_path / "checkpoint"))
    assert_rows_equal(
        table.read().select("partition_acao"), [("A",), ("A",), ("B/'=",), (None,)]
    )


@pytest.mark.parametrize(
    "setting", ["spark.sql.shuffle.partitions", STATE_PARTITIONS_SETTING]
)
def test_unbounded_state_uses_configured_partitions_regardless_of_core_count(
    spark, tmp_path, setting
):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    add_parquet_file(
        tmp_path / "inbox",
        NOTIFICATIONS_SCHEMA,
        [make_notification(1, make_event_record("data/a.parquet"))],
    )
    with using_settings(spark, {setting: str(num_partitions)}):
        run(spark, tmp_path, request_runs, NOTIFICATIONS_SCHEMA)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == num_partitions
