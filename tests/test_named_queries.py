"""Tests for named queries on sample, edge-case and empty tables, using reference SQL where available."""

from __future__ import annotations

from pathlib import Path

import pytest

from foliomill.operators import skew
from foliomill.plans import (
    landing,
    landing_sql,
    get_queries_by_name,
    notifications,
    notifications_sql,
    portfolios,
    portfolios_sql,
    prices,
    prices_sql,
    quality,
    quality_sql,
    refining,
    refining_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_results_equal, connect_duckdb, plan_of

REFERENCE_SQL = {
    refining.refine_portfolio: refining_sql.REFINED_PORTFOLIO,
    refining.refine_quotes: refining_sql.REFINED_QUOTES,
    refining.refine_carteira: refining_sql.REFINED_CARTEIRA,
    refining.refine_positions: refining_sql.REFINED_POSITIONS,
    refining.refine_drifting_files: refining_sql.REFINED_DRIFTING_FILES,
    refining.degraded_summary: refining_sql.FALLBACK_SUMMARY,
    refining.refine_daily_backfill: refining_sql.REFINED_BY_DAY,
    refining.refine_per_run: refining_sql.REFINED_BY_LOGGED_RUN,
    refining.refine_on_notification: refining_sql.REFINED_BY_NOTIFICATION,
    refining.merge_late_files: refining_sql.LATE_MERGE_CHANGES,
    refining.compact_refined_generations: refining_sql.COMPACTED_GENERATIONS,
    refining.maintain_asset_partitions: refining_sql.COMPACTED_AND_BACKFILLED,
    refining.repair_refined_table: refining_sql.REPAIRED_TABLE,
    refining.publish_refined_catalog: refining_sql.PUBLISHED_PARTITIONS,
    refining.lookup_asset_history: refining_sql.ASSET_HISTORY,
    refining.export_query_results: refining_sql.MONTHLY_COMPANY_REPORT,
    landing.land_portfolio_payloads: landing_sql.LANDED_PORTFOLIOS,
    landing.land_quote_payloads: landing_sql.LANDED_QUOTES,
    landing.merge_into_raw_zone: landing_sql.MERGED_RAW_ZONE,
    landing.payloads_to_refined_table: landing_sql.REFINED_PAYLOADS,
    landing.land_versioned_zone: landing_sql.VERSIONS_AT_LANDINGS,
    landing.scan_raw_zone: landing_sql.DAILY_INVENTORY,
    landing.restore_raw_zone: landing_sql.RESTORED_RAW_ZONE,
    landing.crawl_raw_schemas: landing_sql.CRAWLED_COLUMNS,
    notifications.notification_records: notifications_sql.NOTIFICATION_RECORDS,
    notifications.dispatch_notifications: notifications_sql.DISPATCH_DECISIONS,
    notifications.filter_object_events: notifications_sql.DAILY_FILTER_COUNTS,
    notifications.reconcile_notifications: notifications_sql.RECONCILED_OBJECTS,
    notifications.bookmark_file_status: notifications_sql.FILE_STATUS,
    notifications.run_backlog: notifications_sql.BACKLOG_AT_RUNS,
    quality.parse_portfolio_numbers: quality_sql.PARSED_NUMBERS,
    quality.parse_quality_by_day: quality_sql.DAILY_PARSE_QUALITY,
    quality.text_rules_on_numbers: quality_sql.TEXT_PARSING_IMPACT,
    quality.discover_column_roles: quality_sql.COLUMN_ROLES,
    quality.quarantine_raw_rows: quality_sql.REJECTED_PORTFOLIO_ROWS,
    quality.validate_quote_bars: quality_sql.REJECTED_BARS,
    quality.check_weight_totals: quality_sql.FILE_WEIGHT_TOTALS,
    quality.missing_landing_days: quality_sql.LANDING_GAPS,
    quality.refetch_differences: quality_sql.VERSION_DIFFERENCES,
    quality.audit_refined_days: quality_sql.AUDITED_DAYS,
    quality.landing_metrics: quality_sql.FETCH_METRICS,
    quality.find_truncated_payloads: quality_sql.TRUNCATED_FETCHES,
    quality.payload_field_drift: quality_sql.FIELD_DRIFT,
    portfolios.top_assets_per_day: portfolios_sql.TOP_ASSETS_BY_WEIGHT,
    portfolios.class_distribution: portfolios_sql.CLASS_CUBE,
    portfolios.share_class_mix: portfolios_sql.SHARE_CLASS_WEIGHTS,
    portfolios.class_transitions: portfolios_sql.CLASS_TRANSITIONS,
    portfolios.weight_trend: portfolios_sql.WEIGHT_HISTORY,
    portfolios.portfolio_turnover: portfolios_sql.MONTHLY_TURNOVER,
    portfolios.membership_changes: portfolios_sql.ENTRIES_AND_EXITS,
    portfolios.membership_spells: portfolios_sql.MEMBERSHIP_PERIODS,
    portfolios.segment_weights: portfolios_sql.SECTOR_BREAKDOWN,
    portfolios.index_concentration: portfolios_sql.CONCENTRATION,
    portfolios.capped_weights: portfolios_sql.CAPPED_WEIGHTS,
    portfolios.issuer_groups: portfolios_sql.ISSUERS,
    portfolios.similar_indices: portfolios_sql.SIMILAR_INDEX_PAIRS,
    portfolios.security_history: portfolios_sql.SECURITY_VERSIONS,
    prices.daily_returns: prices_sql.DAILY_RETURNS,
    prices.monthly_price_bars: prices_sql.MONTHLY_BARS,
    prices.rolling_volatility: prices_sql.TRAILING_VOLATILITY,
    prices.max_drawdown: prices_sql.WORST_DRAWDOWNS,
    prices.liquidity_ranking: prices_sql.MONTHLY_LIQUIDITY,
    prices.security_betas: prices_sql.MARKET_BETAS,
    prices.holdings_market_value: prices_sql.MARKET_VALUES,
    prices.index_levels: prices_sql.CHAINED_LEVELS,
    prices.segment_return_attribution: prices_sql.SECTOR_CONTRIBUTIONS,
    prices.price_coverage: prices_sql.QUOTE_COVERAGE,
    prices.fund_market_value: prices_sql.FUND_VALUES,
    streams.refine_new_files_stream: streams_sql.TOTALS_OVER_RUNS,
    streams.stream_land_payloads: landing_sql.LANDED_PORTFOLIOS,
    streams.stream_latest_portfolio: streams_sql.CURRENT_MEMBERS,
    streams.stream_hourly_landing: streams_sql.HOURLY_METRICS,
    streams.stream_distinct_triggers: streams_sql.RUN_REQUESTS,
    streams.stream_trigger_bursts: streams_sql.TRIGGER_BURSTS,
    streams.stream_live_objects: streams_sql.LIVE_OBJECTS,
}
QUERIES_WITHOUT_REFERENCE_SQL = [
    query for query in get_queries_by_name().values() if query not in REFERENCE_SQL
]


@pytest.fixture
def hot_index(monkeypatch):
    """Lower the skew threshold so the largest index in the edge-case tables counts as a hot key."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 400)


@pytest.fixture(scope="module")
def folders_dir(spark, hostile_dir, tmp_path_factory):
    """Rewrite the edge-case tables as multi-file directories, partitioning the raw portfolio by day."""
    output_dir = tmp_path_factory.mktemp("folders")
    for file in Path(hostile_dir).iterdir():
        partition_by = (
            ["data_particao"] if file.stem.startswith("raw_portfolio") else []
        )
        spark.read.parquet(str(file)).repartition(3).write.partitionBy(
            partition_by
        ).parquet(str(output_dir / file.name))
    return str(output_dir)


def assert_matches_sql(spark, query, data_dir):
    expected = connect_duckdb(data_dir).sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_results_equal(query(spark, data_dir), expected)
    return expected


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, query):
    assert_matches_sql(spark, query, str(data_root / "sf0.001"))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables_with_hot_index(
    spark, hostile_dir, hot_index, query
):
    assert assert_matches_sql(spark, query, hostile_dir).num_rows > 0


def test_edge_case_tables_contain_hot_and_regular_indices(
    spark, hostile_dir, hot_index
):
    assert "EqualTo(index_code,WIDE)" in plan_of(
        portfolios.weight_trend(spark, hostile_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        landing.crawl_raw_schemas,
        landing.merge_into_raw_zone,
        landing.restore_raw_zone,
        landing.scan_raw_zone,
        quality.discover_column_roles,
        quality.quarantine_raw_rows,
        refining.refine_drifting_files,
        refining.refine_portfolio,
        streams.stream_latest_portfolio,
        streams.stream_live_objects,
    ],
)
def test_matches_sql_on_multi_file_tables(spark, hostile_dir, folders_dir, query):
    assert_results_equal(
        query(spark, folders_dir),
        connect_duckdb(hostile_dir).sql(REFERENCE_SQL[query]).to_arrow_table(),
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_REFERENCE_SQL)
def test_estimates_and_models_return_rows_on_edge_case_tables(
    spark, hostile_dir, hot_index, query
):
    assert query(spark, hostile_dir).collect()


@pytest.mark.parametrize("query", get_queries_by_name().values())
def test_only_schema_queries_return_rows_on_empty_tables(spark, empty_dir, query):
    is_schema_query = query in (
        landing.crawl_raw_schemas,
        quality.discover_column_roles,
    )
    assert bool(query(spark, empty_dir).collect()) == is_schema_query


def test_streaming_query_returns_only_rows_written_by_stream(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(streams, "refine_new_files", lambda *_: None)
    assert streams.refine_new_files_stream(spark, hostile_dir).isEmpty()
