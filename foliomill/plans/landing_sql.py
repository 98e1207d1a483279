"""DuckDB SQL reference queries for :mod:`foliomill.plans.landing`."""

from foliomill.plans.shared_sql import (
    END_OF_DAY,
    LATEST_ROWS_PER_INDEX_DAY,
    NUMBERS,
    fetches,
    landed_results_sql,
    refined,
)

_DESCRIPTIVE_COLUMNS = (
    "result ->> 'cod' AS cod, result ->> 'asset' AS asset, result ->> 'type' AS type"
)
_PLAIN_NUMBER_PATTERN = r"(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*"
_PRICE_COLUMNS = ", ".join(
    f"""CASE WHEN regexp_full_match(result ->> '{field}', '{_PLAIN_NUMBER_PATTERN}')
             THEN TRY_CAST(result ->> '{field}' AS DOUBLE) END AS {field.lower()}"""
    for field in ("prcAbert", "prcFchmt", "prcMax", "prcMin", "voltot")
)
_ZONE_COLUMNS = "index_code, data_particao, data_processamento, cod, asset, type, segment, part, theoricalqty"

_PORTFOLIO_COLUMNS = f"""fetch_id, result_index, index_code, {_DESCRIPTIVE_COLUMNS}, result ->> 'segment' AS segment,
    result ->> 'part' AS part, result ->> 'theoricalQty' AS theoricalqty, data_processamento, data_particao"""
_FIRST_LANDING = "TIMESTAMP '2025-05-06 18:00:00'"
_SECOND_LANDING = "TIMESTAMP '2025-05-19 12:00:00'"

LANDED_PORTFOLIOS = (
    f"SELECT {_PORTFOLIO_COLUMNS} FROM ({landed_results_sql('portfolio_payloads')})"
)

VERSIONS_AT_LANDINGS = f"""
    WITH good AS (SELECT *, fetched_at AS data_processamento, CAST(fetched_at AS DATE) AS data_particao,
                         strftime(fetched_at, 'data/data_particao=%Y-%m-%d/') || lower(index_code)
                             || strftime(fetched_at, '_%Y%m%d.parquet') AS source_key,
                         if(fetched_at <= {_FIRST_LANDING}, {_FIRST_LANDING}, {_SECOND_LANDING}) AS arrived_at,
                         unnest([{_FIRST_LANDING}, {_SECOND_LANDING}]) AS as_of
                  FROM ({fetches("portfolio_payloads")}) WHERE outcome IN ('ok', 'empty')),
         standing AS (SELECT * FROM good WHERE arrived_at <= as_of
                      QUALIFY row_number() OVER (PARTITION BY as_of, source_key
                                                 ORDER BY fetched_at DESC, fetch_id DESC) = 1)
    SELECT as_of, source_key, arrived_at, {_PORTFOLIO_COLUMNS}
    FROM (SELECT *, CAST(generate_subscripts(results, 1) - 1 AS INT) AS result_index, unnest(results) AS result
          FROM standing)"""

LANDED_QUOTES = f"""
    SELECT fetch_id, result_index, index_code, {_DESCRIPTIVE_COLUMNS}, {_PRICE_COLUMNS}, data_processamento, data_particao
    FROM ({landed_results_sql("quote_payloads")})"""

MERGED_RAW_ZONE = f"""
    WITH stored AS ({LATEST_ROWS_PER_INDEX_DAY}),
         versions AS (SELECT DISTINCT index_code, data_particao, data_processamento AS stored_at FROM stored),
         fetched AS (SELECT index_code, CAST(fetched_at AS DATE) AS data_particao, max(fetched_at) AS newest
                     FROM ({fetches("portfolio_payloads")}) WHERE outcome IN ('ok', 'empty') GROUP BY ALL),
         accepted AS (SELECT index_code, data_particao,
                             CASE WHEN stored_at IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
                      FROM fetched LEFT JOIN versions USING (index_code, data_particao)
                      WHERE stored_at IS NULL OR newest >= stored_at)
    SELECT {_ZONE_COLUMNS}, 'kept' AS origin FROM stored ANTI JOIN accepted USING (index_code, data_particao)
    UNION ALL
    SELECT {_ZONE_COLUMNS}, origin FROM ({LANDED_PORTFOLIOS}) JOIN accepted USING (index_code, data_particao)"""

REFINED_PAYLOADS = refined(
    f"SELECT *, {NUMBERS}, {END_OF_DAY} AS run_time FROM ({LANDED_PORTFOLIOS})"
)

DAILY_INVENTORY = """
    SELECT data_particao, count(*) AS row_count, count(DISTINCT source_key) AS file_count,
           count(DISTINCT (source_key, data_processamento)) AS version_count,
           count(DISTINCT index_code) AS index_count, count(DISTINCT cod) AS code_count,
           min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
    FROM raw_portfolio GROUP BY ALL"""

RESTORED_RAW_ZONE = """
    SELECT source_key, index_code, data_particao, data_processamento, arrived_at, cod, asset, type, segment, part,
           theoricalqty, data_processamento < max(data_processamento) OVER (PARTITION BY source_key) AS is_stale
    FROM raw_portfolio WHERE arrived_at <= TIMESTAMP '2025-03-14 20:00:00'
    QUALIFY rank() OVER (PARTITION BY source_key ORDER BY arrived_at DESC, data_processamento DESC) = 1"""

_CELLS = " UNION ALL ".join(
    f"""SELECT * FROM (
            UNPIVOT (SELECT {{'kind': typeof(COLUMNS(*)), 'filled': COLUMNS(*) IS NOT NULL}} FROM {table})
            ON COLUMNS(*) INTO NAME column_name VALUE cell)"""
    for table in ("raw_portfolio", "raw_portfolio_typed")
)

CRAWLED_COLUMNS = f"""
    WITH cells AS (SELECT lower(column_name) AS column_name, cell.filled,
                          replace(replace(lower(cell.kind), 'varchar', 'string'), 'integer', 'int') AS kind
                   FROM ({_CELLS}))
    SELECT column_name, string_agg(DISTINCT kind, ',' ORDER BY kind) AS types_seen,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) ELSE 'string' END AS merged_type,
           count(*) FILTER (filled) AS rows_filled, count(*) FILTER (NOT filled) AS rows_null,
           (SELECT count(*) FROM raw_portfolio) + (SELECT count(*) FROM raw_portfolio_typed) - count(*)
               AS rows_absent
    FROM cells GROUP BY column_name"""
