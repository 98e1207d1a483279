"""Tests for column role discovery and the refine transformation across different input schemas."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from foliomill import ColumnRoles, discover_roles, refine
from foliomill.functions.times import to_instant
from foliomill.operators.refine import (
    merge_refined_days,
    refine_days,
    drop_bookkeeping_columns,
)
from foliomill.session import using_settings
from tests.building import at, make_df, member, make_portfolio_df
from tests.comparing import assert_rows_equal, assert_results_equal

RUN_TIMESTAMP = datetime(2025, 5, 19, 12)
TOTAL_COLUMNS = ["peso_total_carteira", "quantidade_teorica_total"]


@pytest.mark.parametrize(
    ("columns", "weight", "quantity", "keys"),
    [
        (
            "segment type cod asset part theoricalQty",
            "part",
            "theoricalQty",
            "cod asset type",
        ),
        (
            "acao tipo segmento QTD_teorica Peso_pct participacao",
            "Peso_pct",
            "QTD_teorica",
            "acao tipo segmento",
        ),
        ("data_particao cod prcabert prcfchmt voltot", "prcabert", "voltot", "cod"),
        ("a volume voltot", "volume", "voltot", "a volume"),
        ("papel fundo qtd_part qty", "qtd_part", None, "papel fundo"),
        ("Cod b c", "Cod", "b", "Cod b"),
        ("order part_key", "part_key", None, "order part_key"),
        ("only", "only", None, "only"),
        ("data_processamento data_particao", None, None, ""),
    ],
)
def test_discovers_roles_from_column_names(columns, weight, quantity, keys):
    assert discover_roles(columns.split()) == ColumnRoles(
        weight, quantity, tuple(keys.split())
    )


def test_role_overrides_require_existing_columns():
    columns = ["cod", "part", "qty", "w", "q"]
    assert discover_roles(columns, weight="w", quantity="q") == ColumnRoles(
        "w", "q", ("cod",)
    )
    with pytest.raises(ValueError, match="no column named missing"):
        discover_roles(columns, weight="missing")


def test_refined_row_has_expected_values_and_column_order(spark):
    rows = [
        member("A", "0,5", segment=None),
        member("A", None, theoricalqty="2.000.000"),
        member("A", "n/d"),
    ]
    refined_rows = (
        refine(make_portfolio_df(spark, rows), RUN_TIMESTAMP).toArrow().to_pylist()
    )
    expected = {
        "cod": "A",
        "nome_empresa": "ACME",
        "tipo_acao": "ON",
        "peso_total_carteira": 1.5,
        "peso_medio_carteira": 0.75,
        "quantidade_registros": 3,
        "participacao_maxima": 1.0,
        "participacao_minima": 0.5,
        "quantidade_teorica_total": 2_002_000.0,
        "quantidade_teorica_media": 2_002_000 / 3,
        "segmento": "Banks",
        "data_processamento": RUN_TIMESTAMP.replace(tzinfo=timezone.utc),
        "data_extracao": RUN_TIMESTAMP.date(),
        "ano_processamento": 2025,
        "mes_processamento": 5,
        "dia_semana_processamento": 2,
        "timestamp_unix": 1_747_656_000,
        "data_vencimento_estimada": date(2025, 6, 18),
        "dias_desde_inicio_ano": 138,
        "diferenca_dias_processamento": 0,
        "classificacao_peso": "Médio",
        "categoria_quantidade": "Milhões",
        "partition_date": RUN_TIMESTAMP.date(),
        "partition_acao": "A",
    }
    assert [list(row.items()) for row in refined_rows] == [list(expected.items())]


def test_groups_null_keys_and_returns_null_totals_for_unparseable_values(spark):
    rows = [
        member(None, ""),
        member(None, "-"),
        member("", "0,1"),
        *[member("A", "0,1")] * 20,
    ]
    refined_df = refine(make_portfolio_df(spark, rows), RUN_TIMESTAMP)
    assert_rows_equal(
        refined_df.select(
            "cod",
            "partition_acao",
            "peso_total_carteira",
            "peso_medio_carteira",
            "classificacao_peso",
        ),
        [
            (None, None, None, None, "Baixo"),
            ("", None, 0.1, 0.1, "Baixo"),
            ("A", "A", 2.0, 0.1, "Médio"),
        ],
    )


def test_renames_keys_and_fills_missing_descriptive_columns_with_defaults(spark):
    portfolio_df = refine(
        make_df(
            spark,
            "acao string, tipo string, segmento string, peso string",
            [("A/B", "ON", "S", "1")],
        )
    )
    assert portfolio_df.columns[:4] == [
        "nome_empresa",
        "tipo_acao_original",
        "segmento",
        "peso_total_carteira",
    ]
    assert (
        portfolio_df.columns.count("segmento") == 1
        and "tipo_acao" not in portfolio_df.columns
    )
    assert portfolio_df.first()["partition_acao"] == "A/B"

    unknown_schema_df = refine(
        make_df(
            spark, "`a.b` int, `c``d` string, `my.part` string", [(7, "2,5", "1,5")]
        )
    )
    actual_df = unknown_schema_df.select(
        "`a.b`",
        *TOTAL_COLUMNS,
        "nome_empresa",
        "tipo_acao",
        "segmento",
        "partition_acao",
    )
    assert_rows_equal(
        actual_df, [(7, 1.5, 2.5, "EMPRESA_PADRAO", "TIPO_PADRAO", "N/A", "7")]
    )


def test_segment_grouping_key_populates_output_segment_column(spark):
    raw_df = make_df(
        spark,
        "cod string, segment string, part string",
        [("A", "S", "1"), ("A", None, "2")],
    )
    assert_rows_equal(
        refine(raw_df).select("segment", "segmento"), [("S", "S"), (None, None)]
    )


def test_metadata_only_input_produces_single_default_group(spark):
    metadata_df = make_portfolio_df(spark, [member("A"), member("B")]).select(
        "data_processamento", "data_particao"
    )
    assert_rows_equal(
        refine(metadata_df).select("default_group", *TOTAL_COLUMNS),
        [("DEFAULT", 2.0, 2000.0)],
    )


def test_numeric_columns_are_parsed_as_text_only_when_requested(spark):
    raw_df = make_df(
        spark, "cod string, part double, qty double", [("A", 12345678.0, 1234.5)]
    )
    assert_rows_equal(refine(raw_df).select(TOTAL_COLUMNS), [(12345678.0, 1234.5)])
    assert_rows_equal(
        refine(raw_df, numbers_as_text=True).select(TOTAL_COLUMNS),
        [(1.23456787, 12345.0)],
    )


def test_inputs_with_schema_drift_are_parsed_using_their_own_types(spark):
    string_df = make_df(
        spark,
        "cod string, segment string, part string, qty string",
        [("A", None, "1,5", "1.000")],
    )
    numeric_df = make_df(
        spark, "PART double, lot int, cod string", [(0.0004, 1, "A"), (None, 1, "A")]
    )
    for dfs in ([string_df, numeric_df], [numeric_df, string_df]):
        assert_rows_equal(refine(dfs).select(TOTAL_COLUMNS), [(2.5004, 3000.0)])


def test_results_are_independent_of_session_and_run_time_zones(spark):
    raw_df = make_portfolio_df(spark, [member("A", on=9)])
    run_time = datetime(2025, 3, 9, 2, 30)
    expected = [refine(raw_df, run_time).toArrow(), refine_days(raw_df).toArrow()]
    aware_run_time = datetime(2025, 3, 8, 23, 30, tzinfo=timezone(timedelta(hours=-3)))
    # 02:30 does not exist in New York on this date because daylight saving time starts.
    with using_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_results_equal(refine(raw_df, run_time), expected[0])
        assert_results_equal(refine(raw_df, aware_run_time), expected[0])
        assert_results_equal(refine_days(raw_df), expected[1])


def test_merging_same_day_runs_matches_single_pass_refine(spark):
    weights = ["0,1"] * 10 + [None, "n/d", "", "-"]
    raw_df = make_portfolio_df(
        spark,
        [
            member(code, weight, hour=i % 3)
            for code in ("A", None)
            for i, weight in enumerate(weights)
        ],
    )
    runs_df = refine(raw_df, to_instant(col("arrived_at")), foldable=True)
    assert runs_df.count() == 6
    assert_results_equal(
        drop_bookkeeping_columns(merge_refined_days(runs_df)),
        refine(raw_df, at(3, hour=2)),
    )
    with pytest.raises(ValueError, match="cannot be folded"):
        merge_refined_days(refine(raw_df))
