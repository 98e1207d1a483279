"""End-to-end tests that chain CLI commands as a user would."""

from __future__ import annotations

import pytest

from foliomill.cli import main
from foliomill.sources.tables import PAYLOADS_SCHEMA, RAW_PORTFOLIO_SCHEMA
from tests.building import add_parquet_file, at, make_date, make_fetch, member
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@name`` to ``tmp_path / name`` and returns captured stdout."""

    def run_command(*args: str) -> str:
        main([str(tmp_path / arg[1:]) if arg.startswith("@") else arg for arg in args])
        return capsys.readouterr().out

    return run_command


def test_downloaded_json_to_csv_query_result(run, tmp_path):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "IDX_today.json").write_text(
        make_fetch(1, "A", "A")["body"]
    )
    (tmp_path / "downloads" / "OTHER.json").write_text(
        "<html>made up for the test</html>"
    )
    assert "landed 2 rows of 13 columns; 1 fetches failed" in run(
        "land", "@downloads", "@raw", "--json-files"
    )
    run("refine", "@raw", "@refined", "--run-time", "2025-05-19T23:00-03:00")
    run(
        "sql",
        "SELECT partition_date, peso_total_carteira FROM t",
        "@out",
        "--refined",
        "@refined",
        "--table",
        "t",
    )
    csv_contents = [file.read_text() for file in tmp_path.glob("out/*/*.csv")]
    assert csv_contents == ["partition_date,peso_total_carteira\n2025-05-20,3.0\n"]


def test_chain_output_passes_audit(run, tmp_path):
    add_parquet_file(tmp_path / "fetches", PAYLOADS_SCHEMA, [make_fetch(1, "A")])
    run("chain", "@fetches", "@raw", "@refined")
    assert str(make_date(3)) not in run("audit", "@raw", "@refined")
    assert "theoricalqty" in run("crawl", "@raw", "@schema")


def test_incremental_runs_on_any_schema_can_be_compacted(spark, run, tmp_path):
    (tmp_path / "raw").mkdir()
    run("refine-new", "@raw", "@refined", "@checkpoint")
    assert not (tmp_path / "refined").exists()
    for day in (1, 2):
        add_parquet_file(
            tmp_path / "raw" / f"data_particao={make_date(day)}",
            "acao string, peso string",
            [("ACME", "1,5")],
        )
    run("refine-new", "@raw", "@refined", "@checkpoint", "--max-files", "1")
    assert spark.table("refined_portfolio").count() == 2
    run("compact", "@refined")
    totals_df = spark.sql(
        "SELECT count(*) - count(DISTINCT partition_date), sum(generations) FROM refined_portfolio"
    )
    assert_rows_equal(totals_df, [(0, 2)])


def test_maintenance_commands_on_versioned_raw_zone(spark, run, tmp_path):
    add_parquet_file(
        tmp_path / "raw", RAW_PORTFOLIO_SCHEMA, [member("A"), member("B", on=1)]
    )
    run("backfill", "@raw", "@refined", "--first-day", str(make_date(2)))
    add_parquet_file(
        tmp_path / "raw", RAW_PORTFOLIO_SCHEMA, [member("A", "n/d", arrived_at=at(5))]
    )
    assert "stale" in run("audit", "@raw", "@refined")
    assert "updated" in run("merge-late", "@raw", "@refined")
    run("quarantine", "@raw", "@clean", "@rejected")
    run("restore", "@raw", at(2).isoformat(), "@restored")
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("clean", "rejected", "restored")
    ] == [2, 1, 1]


def test_named_query_prints_or_writes_result(spark, run, hostile_dir, tmp_path):
    assert "gap_start" in run("query", "missing_landing_days", hostile_dir)
    run("query", "daily_returns", hostile_dir, "--output", "@returns")
    assert "daily_return" in spark.read.parquet(str(tmp_path / "returns")).columns
    with pytest.raises(SystemExit):
        run("query", "no_such_query", hostile_dir)


def test_refine_output_can_be_compacted_and_backfilled(spark, run, tmp_path):
    add_parquet_file(
        tmp_path / "raw",
        RAW_PORTFOLIO_SCHEMA,
        [member("0012", "1"), member("7", "2", on=2)],
    )
    for hour in (8, 12):
        run("refine", "@raw", "@refined", "--run-time", at(3, hour).isoformat())
    assert "compacted 1 days" in run("compact", "@refined")
    totals_sql = (
        "SELECT partition_acao, peso_total_carteira, generations FROM refined_portfolio"
    )
    assert_rows_equal(spark.sql(totals_sql), [("0012", 2.0, 2), ("7", 4.0, 2)])
    run("backfill", "@raw", "@refined", "--first-day", str(make_date(3)))
    assert_rows_equal(spark.sql(totals_sql), [("0012", 1.0, 1)])
    assert spark.sql("SHOW PARTITIONS refined_portfolio").count() == 1


@pytest.mark.parametrize("options", [[], ["--keep-versions"]])
def test_landed_data_supports_backfill_late_merge_and_restore(
    spark, run, tmp_path, options
):
    add_parquet_file(tmp_path / "fetches", PAYLOADS_SCHEMA, [make_fetch(1, "A")])
    run("land", "@fetches", "@raw", "--arrived-at", at(3, 10).isoformat(), *options)
    run("backfill", "@raw", "@refined")
    add_parquet_file(
        tmp_path / "fetches", PAYLOADS_SCHEMA, [make_fetch(2, "A", "B", index="IY")]
    )
    run("land", "@fetches", "@raw", *options)
    run("merge-late", "@raw", "@refined")
    assert_rows_equal(
        spark.sql("SELECT cod, quantidade_registros FROM refined_portfolio"),
        [("A", 2), ("B", 1)],
    )
    assert str(make_date(3)) not in run("repair", "@raw", "@refined")
    run("restore", "@raw", at(4).isoformat(), "@restored")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "restored")).select("fetch_id"), [(1,)]
    )
