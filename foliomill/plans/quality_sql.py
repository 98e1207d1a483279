"""DuckDB SQL equivalents of the queries in :mod:`foliomill.plans.quality`."""

from foliomill.plans.shared_sql import (
    PARSED,
    exact_sum_sql,
    fetches,
    parse_quantity_sql,
    parse_weight_sql,
)


def _number_to_text_sql(column: str) -> str:
    candidates_sql = (
        f"list_transform(range(1, 17), lambda n: printf('%.' || n || 'e', {column}))"
    )
    shortest_round_trip_sql = (
        f"list_filter({candidates_sql}, lambda t: CAST(t AS DOUBLE) = {column})[1]"
    )
    return rf"""
        CASE WHEN {column} = 0 OR (abs({column}) >= 0.001 AND abs({column}) < 1e7) THEN CAST({column} AS VARCHAR)
             ELSE regexp_replace({shortest_round_trip_sql}, 'e\+?(-?)0*', 'E\1') END"""


def _role_row_sql(
    table: str,
    weight_spec: tuple[str, str],
    quantity_spec: tuple[str | None, str],
    group_keys: str,
) -> str:
    quantity_name_sql = "NULL" if quantity_spec[0] is None else f"'{quantity_spec[0]}'"
    return f"""
    SELECT '{table}' AS table_name, '{weight_spec[0]}' AS weight_column, {quantity_name_sql} AS quantity_column,
           '{group_keys}' AS group_columns, split_part('{group_keys}', ',', 1) AS partition_column, count(*) AS row_count,
           sum(CAST({weight_spec[1]} AS DOUBLE)) AS weight_total, sum(CAST({quantity_spec[1]} AS DOUBLE)) AS quantity_total
    FROM {table}"""


def _text_roles_sql(
    table: str, weight_column: str, quantity_column: str, group_keys: str
) -> str:
    return _role_row_sql(
        table,
        (weight_column, parse_weight_sql(weight_column)),
        (quantity_column, parse_quantity_sql(quantity_column)),
        group_keys,
    )


def _numeric_roles_sql(
    table: str, weight_column: str, quantity_column: str, group_keys: str
) -> str:
    return _role_row_sql(
        table,
        (weight_column, f"coalesce({weight_column}, 1)"),
        (quantity_column, f"coalesce({quantity_column}, 1000)"),
        group_keys,
    )


_ALL_FETCHES = f"""
    SELECT 'portfolio' AS feed, * FROM ({fetches("portfolio_payloads")})
    UNION ALL
    SELECT 'quote', * FROM ({fetches("quote_payloads")})"""

PARSED_NUMBERS = f"""
    SELECT index_code, data_particao, data_processamento, cod, part, theoricalqty, weight, quantity
    FROM ({PARSED})"""

DAILY_PARSE_QUALITY = f"""
    SELECT data_particao, count(*) AS row_count,
           count(*) - count(part) AS weights_defaulted, count(*) - count(weight) AS weights_unreadable,
           count(*) - count(theoricalqty) AS quantities_defaulted,
           count(*) - count(quantity) AS quantities_unreadable, coalesce(sum(weight), 0) AS weight_total,
           coalesce(sum(weight) FILTER (part IS NOT NULL), 0) AS weight_without_defaults
    FROM ({PARSED}) GROUP BY ALL"""

TEXT_PARSING_IMPACT = f"""
    WITH texts AS (SELECT *, {_number_to_text_sql("part")} AS part_text, {_number_to_text_sql("theoricalqty")} AS quantity_text
                   FROM raw_portfolio_typed),
         both_ways AS (SELECT data_particao, coalesce(part, 1) AS w, {parse_weight_sql("part_text")} AS text_w,
                              coalesce(theoricalqty, 1000) AS q, {parse_quantity_sql("quantity_text")} AS text_q
                       FROM texts)
    SELECT data_particao, count(*) AS row_count,
           count(*) FILTER (w IS DISTINCT FROM text_w) AS weights_changed,
           count(*) FILTER (q IS DISTINCT FROM text_q) AS quantities_changed,
           sum(w) AS direct_weight, coalesce(sum(text_w), 0) AS text_weight,
           sum(q) AS direct_quantity, coalesce(sum(text_q), 0) AS text_quantity
    FROM both_ways GROUP BY ALL"""

COLUMN_ROLES = " UNION ALL ".join(
    [
        _text_roles_sql("raw_portfolio", "part", "theoricalqty", "cod,asset,type"),
        _numeric_roles_sql(
            "raw_portfolio_typed", "part", "theoricalqty", "cod,asset,type"
        ),
        _text_roles_sql(
            "raw_carteira", "peso_pct", "qtd_teorica", "acao,tipo,segmento"
        ),
        _role_row_sql(
            "raw_positions",
            ("qtd_part", parse_weight_sql("qtd_part")),
            (None, "1000"),
            "papel,fundo",
        ),
        _numeric_roles_sql("raw_quotes", "prcabert", "voltot", "cod,asset,type"),
        _numeric_roles_sql("orders", "o_orderkey", "o_custkey", "o_orderkey,o_custkey"),
    ]
)

REJECTED_PORTFOLIO_ROWS = f"""
    SELECT source_key, data_processamento, cod, part, theoricalqty,
           concat_ws(',', CASE WHEN coalesce(trim(cod, ' '), '') = '' THEN 'missing_code' END,
                          CASE WHEN part IS NULL THEN 'missing_weight' END,
                          CASE WHEN weight IS NULL THEN 'unreadable_weight' END,
                          CASE WHEN weight < 0 OR weight > 100 THEN 'weight_out_of_range' END,
                          CASE WHEN theoricalqty IS NULL THEN 'missing_quantity' END,
                          CASE WHEN quantity IS NULL THEN 'unreadable_quantity' END,
                          CASE WHEN quantity < 0 THEN 'negative_quantity' END) AS reasons
    FROM ({PARSED}) WHERE reasons <> ''"""

REJECTED_BARS = """
    SELECT cod, data_particao, data_processamento, prcabert, prcfchmt, prcmax, prcmin, voltot,
           concat_ws(',', CASE WHEN coalesce(trim(cod, ' '), '') = '' THEN 'missing_code' END,
                          CASE WHEN o + c + h + l + v IS NULL THEN 'missing_value' END,
                          CASE WHEN o <= 0 OR c <= 0 OR h <= 0 OR l <= 0 THEN 'nonpositive_price' END,
                          CASE WHEN v < 0 THEN 'negative_volume' END,
                          CASE WHEN h < l THEN 'high_below_low' END,
                          CASE WHEN o > h OR c > h OR o < l OR c < l THEN 'outside_range' END) AS reasons
    FROM (SELECT *, if(isfinite(prcabert), prcabert, NULL) AS o, if(isfinite(prcfchmt), prcfchmt, NULL) AS c,
                 if(isfinite(prcmax), prcmax, NULL) AS h, if(isfinite(prcmin), prcmin, NULL) AS l,
                 if(isfinite(voltot), voltot, NULL) AS v
          FROM raw_quotes)
    WHERE reasons <> ''"""

FILE_WEIGHT_TOTALS = f"""
    SELECT index_code, data_particao, data_processamento, count(*) AS row_count,
           count(DISTINCT cod) FILTER (listings > 1) AS repeated_codes, sum(weight) AS weight_total,
           CASE WHEN count(weight) = 0 THEN 'unreadable' WHEN {exact_sum_sql("weight")} < 99.9 THEN 'under'
                WHEN {exact_sum_sql("weight")} > 100.1 THEN 'over' ELSE 'ok' END AS verdict,
           data_processamento = max(data_processamento) OVER (PARTITION BY index_code, data_particao) AS is_latest
    FROM (SELECT *, count(*) OVER (PARTITION BY index_code, data_particao, data_processamento, cod) AS listings
          FROM ({PARSED}))
    GROUP BY index_code, data_particao, data_processamento"""

LANDING_GAPS = """
    WITH steps AS (SELECT index_code, data_particao AS landed,
                          lead(data_particao) OVER (PARTITION BY index_code ORDER BY data_particao) AS next_landed
                   FROM (SELECT DISTINCT index_code, data_particao FROM raw_portfolio))
    SELECT index_code, min(data_particao) AS gap_start, max(data_particao) AS gap_end,
           CAST(count(*) AS INT) AS missing_days
    FROM steps JOIN (SELECT DISTINCT data_particao FROM raw_portfolio)
         ON data_particao > landed AND data_particao < next_landed
    GROUP BY index_code, landed"""

VERSION_DIFFERENCES = f"""
    WITH numbered AS (SELECT *, dense_rank() OVER (PARTITION BY index_code, data_particao
                                                   ORDER BY data_processamento) AS n
                      FROM ({PARSED})),
         versions AS (SELECT DISTINCT index_code, data_particao, n, data_processamento FROM numbered WHERE n > 1),
         later AS (SELECT index_code, data_particao, n, cod, max(weight) AS weight_after, true AS is_after
                   FROM numbered WHERE cod IS NOT NULL GROUP BY ALL),
         earlier AS (SELECT index_code, data_particao, n + 1 AS n, cod, weight_after AS weight_before,
                            true AS is_before
                     FROM later)
    SELECT index_code, data_particao, data_processamento, cod,
           CASE WHEN is_before IS NULL THEN 'added' WHEN is_after IS NULL THEN 'removed' ELSE 'reweighted' END
               AS change_kind,
           weight_before, weight_after
    FROM (SELECT * FROM earlier FULL JOIN later USING (index_code, data_particao, n, cod))
         JOIN versions USING (index_code, data_particao, n)
    WHERE is_before IS NULL OR is_after IS NULL OR weight_before IS DISTINCT FROM weight_after"""

FETCH_METRICS = f"""
    SELECT feed, fetch_id, index_code, outcome,
           CASE WHEN outcome IN ('ok', 'empty') THEN len(results) END AS row_count,
           CASE WHEN outcome IN ('ok', 'empty')
                THEN CAST(2 + len(list_distinct(flatten(list_transform(results, lambda r: json_keys(r))))) AS INT)
           END AS column_count
    FROM ({_ALL_FETCHES})"""

TRUNCATED_FETCHES = f"""
    SELECT fetch_id, index_code, fetched_at, TRY_CAST(doc ->> '$.page.totalRecords' AS BIGINT) AS declared_rows,
           len(results) AS received_rows,
           CASE WHEN len(results) >= 120 THEN 'page_limit' ELSE 'cut_short' END AS cause,
           coalesce(list_sum(list_transform(results, lambda r: {parse_weight_sql("r ->> 'part'")})), 0) AS weight_received
    FROM ({fetches("portfolio_payloads")})
    WHERE outcome IN ('ok', 'empty') AND json_type(doc, '$.page.totalRecords') IN ('BIGINT', 'UBIGINT')
      AND declared_rows > received_rows"""

FIELD_DRIFT = f"""
    WITH elements AS (SELECT feed, fetch_id, fetched_at, unnest(results) AS result
                      FROM ({_ALL_FETCHES}) WHERE outcome IN ('ok', 'empty')),
         fields AS (SELECT *, unnest(list_distinct(json_keys(result))) AS field_name FROM elements),
         typed AS (SELECT *, json_type(result, '/' || field_name) AS kind FROM fields)
    SELECT feed, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS element_count, count(DISTINCT fetch_id) AS fetch_count,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM typed GROUP BY ALL"""

_SUMS_DIFFER = " OR ".join(
    f"""CASE WHEN isfinite(r.{column}) AND isfinite(s.{column})
             THEN abs(r.{column} - s.{column}) > 1e-6 + 1e-9 * abs(r.{column}) ELSE r.{column} <> s.{column} END"""
    for column in ("weight", "quantity")
)

AUDITED_DAYS = f"""
    WITH r AS (SELECT data_particao AS partition_date, [cod, asset, type] AS id, count(*) AS n,
                      sum(coalesce(part, 1)) AS weight, sum(coalesce(theoricalqty, 1000)) AS quantity
               FROM raw_portfolio_typed GROUP BY ALL),
         s AS (SELECT partition_date, [cod, nome_empresa, tipo_acao] AS id, sum(quantidade_registros) AS n,
                      sum(coalesce(peso_total_carteira, 0)) AS weight,
                      sum(coalesce(quantidade_teorica_total, 0)) AS quantity
               FROM stored_refined GROUP BY ALL)
    SELECT partition_date, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS raw_rows,
           CAST(coalesce(sum(s.n), 0) AS BIGINT) AS covered_rows,
           count(*) FILTER (s.n IS NULL) AS groups_missing, count(*) FILTER (r.n IS NULL) AS groups_extra,
           count(*) FILTER (s.n > r.n) AS groups_doubled,
           count(*) FILTER (s.n < r.n OR s.n = r.n AND ({_SUMS_DIFFER})) AS groups_stale,
           CASE WHEN count(s.n) = 0 THEN 'missing' WHEN count(r.n) = 0 THEN 'orphan'
                WHEN groups_doubled > 0 THEN 'doubled'
                WHEN groups_missing + groups_extra + groups_stale > 0 THEN 'stale' ELSE 'ok' END AS verdict
    FROM r FULL JOIN s USING (partition_date, id) GROUP BY partition_date"""
