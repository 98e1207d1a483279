"""Tests for the raw zone landing, crawl, quarantine and restore jobs, including reruns and failure recovery."""

from __future__ import annotations

import pytest

from foliomill import PORTFOLIO_FEED, land, run_chain
from foliomill.jobs import landing
from foliomill.jobs.crawl import crawl, read_crawled
from foliomill.jobs.landing import raw_zone, zone_fetch_log
from foliomill.jobs.quarantine import quarantine
from foliomill.jobs.restore import restore_zone
from foliomill.jobs.versions import VersionedZone
from foliomill.quality.faults import portfolio_checks, quote_checks
from foliomill.session import using_settings
from foliomill.sinks.partitioned import PartitionedFolder
from foliomill.sinks.refined import RefinedTable
from foliomill.sources.raw_zone import read_raw_zone
from tests.building import (
    add_parquet_file,
    at,
    make_price_bar,
    list_data_files,
    make_date,
    make_fetch,
    member,
    make_payloads_df,
    make_portfolio_df,
    make_quotes_df,
)
from tests.comparing import assert_rows_equal, plan_of
from tests.failing import Stopped, stopped_after, stopped_at


def landed(spark, zone_dir, *fetches):
    return land(make_payloads_df(spark, fetches), PORTFOLIO_FEED, str(zone_dir), at(9))


def read_codes(spark, zone_dir):
    return sorted(row.cod for row in read_raw_zone(spark, str(zone_dir)).collect())


def test_lands_latest_successful_fetch_and_reports_failures(spark, tmp_path):
    latest = make_fetch(3, "C", "C", hour=10)
    failed = make_fetch(4, "D", hour=11, http_status=503)
    report = landed(
        spark,
        tmp_path,
        make_fetch(1, "A"),
        make_fetch(2, "B", hour=10),
        latest,
        latest,
        failed,
    )
    assert read_codes(spark, tmp_path / f"data_particao={make_date(3)}") == ["C", "C"]
    assert (report.row_count, len(report.schema), report.days, report.failed_count) == (
        2,
        13,
        [make_date(3)],
        1,
    )
    assert_rows_equal(report.failed.select("fetch_id", "outcome"), [(4, "http_error")])


def test_landing_overwrites_only_matching_index_and_date(spark, tmp_path):
    landed(
        spark,
        tmp_path,
        make_fetch(1, "old"),
        make_fetch(2, "neighbour", index="IY"),
        make_fetch(3, "next day", on=4),
    )
    other_partition_files = list_data_files(tmp_path / f"data_particao={make_date(4)}")
    for _ in range(2):
        report = landed(
            spark,
            tmp_path,
            make_fetch(4, "new", hour=10),
            make_fetch(5, "too old", on=4, hour=8),
        )
        assert read_codes(spark, tmp_path) == ["neighbour", "new", "next day"]
        assert_rows_equal(report.landed.select("fetch_id", "origin"), [(4, "replaced")])
    assert other_partition_files <= list_data_files(tmp_path)
    assert zone_fetch_log(spark, str(tmp_path)).read().count() == 5


def test_landing_new_index_preserves_existing_partition_files(spark, tmp_path):
    landed(spark, tmp_path, make_fetch(1, "A"))
    files_before = list_data_files(tmp_path)
    landed(spark, tmp_path, make_fetch(2, "B", index="IY"))
    assert files_before < list_data_files(tmp_path) and read_codes(spark, tmp_path) == [
        "A",
        "B",
    ]


def test_empty_fetch_clears_partition_and_supersedes_older_fetches(spark, tmp_path):
    landed(spark, tmp_path, make_fetch(1, "A"))
    landed(spark, tmp_path, make_fetch(2, hour=12))
    landed(spark, tmp_path, make_fetch(3, "late", hour=10))
    assert read_codes(spark, tmp_path) == []


def test_landing_preserves_existing_columns_missing_from_new_rows(spark, tmp_path):
    raw_zone(spark, str(tmp_path)).append(
        make_portfolio_df(spark, [member("stored", index="IY")])
    )
    landed(spark, tmp_path, make_fetch(1, "new"))
    zone_df = read_raw_zone(spark, str(tmp_path)).select(
        "cod", "arrived_at", "fetch_id"
    )
    assert_rows_equal(zone_df, [("stored", at(3), None), ("new", at(9), 1)])


@pytest.mark.parametrize(
    ("stop", "owner", "step"),
    [
        (stopped_after, PartitionedFolder, "append"),
        (stopped_at, RefinedTable, "publish"),
    ],
)
def test_pipeline_can_restart_after_failure(spark, tmp_path, table, stop, owner, step):
    payloads_df = make_payloads_df(
        spark, [make_fetch(1, "A", "A"), make_fetch(2, "A", on=4)]
    )
    with stop(owner, step), pytest.raises(Stopped):
        run_chain(payloads_df, PORTFOLIO_FEED, str(tmp_path / "raw"), table)
    run_chain(payloads_df, PORTFOLIO_FEED, str(tmp_path / "raw"), table)
    assert_rows_equal(
        table.read().select("partition_date", "quantidade_registros"),
        [(make_date(3), 2), (make_date(4), 1)],
    )


def test_partition_value_overrides_file_column_with_same_name(spark, tmp_path):
    add_parquet_file(
        tmp_path / f"data_particao={make_date(3)}",
        "cod string, data_particao string",
        [("A", "1999-01-01")],
    )
    assert_rows_equal(read_raw_zone(spark, str(tmp_path)), [("A", make_date(3))])


def test_crawl_detects_type_conflicts_and_saves_merged_schema(spark, tmp_path):
    raw_dir = tmp_path / "raw zone"
    schema_dir = str(tmp_path / "schema")
    add_parquet_file(
        raw_dir / f"data_particao={make_date(3)}",
        "cod string, part string",
        [("A", "1,5"), (None, "")],
    )
    add_parquet_file(
        raw_dir / f"data_particao={make_date(3)}",
        "cod string, Part double, lote int",
        [("B", 2.5, None)],
    )
    add_parquet_file(
        raw_dir / f"data_particao={make_date(4)}",
        "cod string, part string",
        [("C", None)],
    )
    assert_rows_equal(
        crawl(spark, str(raw_dir), schema_dir),
        [
            ("cod", "string", "string", 3, 1, 0),
            ("part", "double,string", "string", 3, 1, 0),
            ("lote", "int", "int", 0, 1, 3),
            ("data_particao", "date", "date", 4, 0, 0),
        ],
    )
    crawled_df = read_crawled(spark, str(raw_dir), schema_dir).select("cod", "part")
    assert_rows_equal(crawled_df, [("A", "1,5"), (None, ""), ("B", "2.5"), ("C", None)])


def test_quarantine_rerun_removes_stale_clean_and_rejected_rows(spark, tmp_path):
    output_dirs = str(tmp_path / "clean"), str(tmp_path / "rejected")
    initial_rows = [
        member("A"),
        member(" ", "101", on=4, theoricalqty="-1"),
        member("B", None, on=4),
    ]
    report = quarantine(
        make_portfolio_df(spark, initial_rows), portfolio_checks(), *output_dirs
    )
    assert (
        report.clean_count,
        report.rejected_count,
        report.fault_counts["missing_weight"],
    ) == (1, 2, 1)
    expected_reasons = [
        ("missing_code,weight_out_of_range,negative_quantity",),
        ("missing_weight",),
    ]
    assert_rows_equal(report.rejected.select("reasons"), expected_reasons)

    quarantine(
        make_portfolio_df(spark, [member("A", "n/d"), member("B", on=4)]),
        portfolio_checks(),
        *output_dirs,
    )
    assert [read_codes(spark, output_dir) for output_dir in output_dirs] == [
        ["B"],
        ["A"],
    ]


def test_missing_price_does_not_fail_comparison_checks(spark):
    bars = [
        make_price_bar("sound", 5.0),
        make_price_bar("nan", 5.0, prcmax=float("nan")),
        make_price_bar("upturned", 5.0, prcmax=4.0, voltot=-1.0),
    ]
    assert_rows_equal(
        quote_checks()
        .with_reasons(make_quotes_df(spark, bars))
        .select("cod", "reasons"),
        [
            ("sound", ""),
            ("nan", "missing_value"),
            ("upturned", "negative_volume,high_below_low,outside_range"),
        ],
    )


def test_restore_uses_latest_write_and_rejects_non_empty_directory(spark, tmp_path):
    writes = [
        member("newer", hour=10),
        member("overwriting", arrived_at=at(3, 11)),
        member("future", hour=12),
    ]
    restored_df = restore_zone(
        make_portfolio_df(spark, writes), at(3, 11), str(tmp_path)
    )
    assert_rows_equal(restored_df.select("cod", "is_stale"), [("overwriting", True)])
    with pytest.raises(FileExistsError):
        restore_zone(make_portfolio_df(spark, writes), at(3, 12), str(tmp_path))


def test_landing_sets_source_key_and_preserves_first_arrival_time(spark, tmp_path):
    landed(spark, tmp_path, make_fetch(1, "A"))
    land(
        make_payloads_df(spark, [make_fetch(1, "A"), make_fetch(2, "B", index="IY")]),
        PORTFOLIO_FEED,
        str(tmp_path),
        at(10),
    )
    key_template = "data/data_particao=2025-03-03/{}_20250303.parquet"
    metadata_df = read_raw_zone(spark, str(tmp_path)).select("source_key", "arrived_at")
    assert_rows_equal(
        metadata_df,
        [(key_template.format("ix"), at(9)), (key_template.format("iy"), at(10))],
    )


@pytest.mark.parametrize("room_for_all_ids", [0, 1000])
def test_selects_payloads_without_shuffling_bodies(
    spark, monkeypatch, room_for_all_ids
):
    monkeypatch.setattr(landing, "MAX_BROADCAST_BYTES", room_for_all_ids)
    payloads_df = make_payloads_df(
        spark, [make_fetch(1, "A"), make_fetch(2, "B"), make_fetch(3, "C")]
    )
    fetches = landing.classify_fetches(payloads_df)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        selected_df = landing.select_fetch_payloads(
            payloads_df, fetches, fetches.log.filter("fetch_id < 3")
        )
        assert "hashpartitioning" not in plan_of(selected_df)
    assert_rows_equal(selected_df.select("fetch_id"), [(1,), (2,)])


def test_versioned_zone_retains_old_versions_and_lands_each_fetch_once(spark, tmp_path):
    zone = VersionedZone(spark, str(tmp_path))
    initial_df = make_payloads_df(
        spark, [make_fetch(1, "old"), make_fetch(2, "gone", index="IY")]
    )
    with stopped_after(PartitionedFolder, "append"), pytest.raises(Stopped):
        zone.land(initial_df, PORTFOLIO_FEED, at(4))
    assert [
        zone.land(initial_df, PORTFOLIO_FEED, at(5)).row_count for _ in range(2)
    ] == [2, 0]
    zone.land(
        make_payloads_df(
            spark, [make_fetch(3, "new", hour=10), make_fetch(4, hour=10, index="IY")]
        ),
        PORTFOLIO_FEED,
        at(6),
    )
    assert read_codes(spark, tmp_path) == ["gone", "new", "old"]
    assert_rows_equal(
        zone.as_of(at(4)).select("cod", "arrived_at"), [("old", at(4)), ("gone", at(4))]
    )
    assert_rows_equal(zone.as_of(at(6)).select("cod", "arrived_at"), [("new", at(6))])
