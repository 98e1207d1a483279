"""DuckDB SQL fragments shared by several queries, written for readability rather than performance."""

from __future__ import annotations


def parse_weight_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a weight."""
    cleaned = f"regexp_replace(replace({expr}, ',', '.'), '[^0-9.-]', '', 'g')"
    return f"CASE WHEN ({expr}) IS NULL THEN 1 ELSE TRY_CAST({cleaned} AS DOUBLE) END"


def parse_quantity_sql(expr: str) -> str:
    """Return SQL that parses a string as a quantity. A plain DuckDB cast would accept ``1_000`` and reject ``5d``."""
    cleaned = (
        rf"regexp_replace(translate({expr}, ',_.', '.?'), '([\d.])[dDfF]\s*$', '\1')"
    )
    return (
        f"CASE WHEN ({expr}) IS NULL THEN 1000 ELSE TRY_CAST({cleaned} AS DOUBLE) END"
    )


def exact_sum_sql(expr: str) -> str:
    """Return SQL that sums doubles as decimals via their shortest string form. Infinities are clamped to +/-1e17."""
    clamped = f"CASE WHEN {expr} > 1e17 THEN 1e17 WHEN {expr} < -1e17 THEN -1e17 ELSE {expr} END"
    return f"sum(CAST(CAST({clamped} AS VARCHAR) AS DECIMAL(38, 18)))"


def weight_class_sql(expr: str) -> str:
    """Return SQL that classifies a weight as high, medium or low."""
    return f"CASE WHEN {expr} > 2 THEN 'Alto' WHEN {expr} > 1 THEN 'Médio' ELSE 'Baixo' END"


def month_start_sql(expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def refined(
    source_query: str,
    keys: str = "cod, asset AS nome_empresa, type AS tipo_acao",
    descriptions: str = "min(segment) AS segmento,",
    partition: str = "cod",
) -> str:
    """Return SQL that builds refined rows from a query with the raw keys, ``weight``, ``quantity`` and ``run_time``."""
    return f"""
    SELECT {keys},
           CAST({exact_sum_sql("weight")} AS DOUBLE) AS peso_total_carteira, avg(weight) AS peso_medio_carteira,
           count(*) AS quantidade_registros,
           max(weight) AS participacao_maxima, min(weight) AS participacao_minima,
           sum(quantity) AS quantidade_teorica_total, avg(quantity) AS quantidade_teorica_media,
           {descriptions}
           run_time AS data_processamento, run_day AS data_extracao,
           CAST(year(run_day) AS INT) AS ano_processamento, CAST(month(run_day) AS INT) AS mes_processamento,
           CAST(dayofweek(run_day) + 1 AS INT) AS dia_semana_processamento,
           epoch_us(run_time) // 1000000 AS timestamp_unix, run_day + 30 AS data_vencimento_estimada,
           CAST(run_day - DATE '2025-01-01' AS INT) AS dias_desde_inicio_ano,
           0 AS diferenca_dias_processamento,
           {weight_class_sql(exact_sum_sql("weight"))} AS classificacao_peso,
           CASE WHEN {exact_sum_sql("quantity")} > 1000000000 THEN 'Bilhões'
                WHEN {exact_sum_sql("quantity")} > 1000000 THEN 'Milhões'
                ELSE 'Milhares' END AS categoria_quantidade,
           run_day AS partition_date, nullif({partition}, '') AS partition_acao
    FROM (SELECT *, CAST(run_time AS DATE) AS run_day FROM ({source_query}))
    GROUP BY ALL"""


def fetches(table: str) -> str:
    """Return SQL that adds the ``outcome`` and parsed ``results`` list to each fetch in ``table``."""
    return f"""
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response'
                   WHEN http_status >= 400 THEN 'http_error'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN json_type(doc, '$.results') <> 'ARRAY' THEN 'bad_results'
                   WHEN len(list_filter(results, lambda r: json_type(r) <> 'OBJECT')) > 0 THEN 'bad_results'
                   WHEN len(results) = 0 THEN 'empty'
                   ELSE 'ok' END AS outcome
    FROM (SELECT *, json_extract(doc, '$.results[*]') AS results
          FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {table}))"""


def landed_results_sql(table: str) -> str:
    """Return SQL that explodes the latest successful fetch per index and day into one row per ``result``."""
    return f"""
    SELECT fetch_id, CAST(generate_subscripts(results, 1) - 1 AS INT) AS result_index, index_code,
           unnest(results) AS result, fetched_at AS data_processamento, CAST(fetched_at AS DATE) AS data_particao
    FROM (SELECT * FROM ({fetches(table)}) WHERE outcome IN ('ok', 'empty')
          QUALIFY row_number() OVER (PARTITION BY index_code, CAST(fetched_at AS DATE)
                                     ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""


NUMBERS = f"{parse_weight_sql('part')} AS weight, {parse_quantity_sql('theoricalqty')} AS quantity"
PARSED = f"SELECT *, {NUMBERS} FROM raw_portfolio"
END_OF_DAY = "data_particao + TIME '23:59:59'"
DAILY_REFINED = refined(f"SELECT *, {END_OF_DAY} AS run_time FROM ({PARSED})")

LATEST_ROWS_PER_INDEX_DAY = f"""
    SELECT * FROM ({PARSED})
    QUALIFY data_processamento = max(data_processamento) OVER (PARTITION BY index_code, data_particao)"""

LATEST_ROWS_PER_INDEX = f"""
    SELECT * FROM ({PARSED})
    QUALIFY rank() OVER (PARTITION BY index_code ORDER BY data_particao DESC, data_processamento DESC) = 1"""

MEMBERS = f"""
    SELECT index_code, data_particao, cod, max(weight) AS weight, max(quantity) AS quantity,
           min(segment) AS segment
    FROM ({LATEST_ROWS_PER_INDEX_DAY}) WHERE cod IS NOT NULL GROUP BY ALL"""

NOTIFICATION_DOCUMENTS = "SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM object_notifications"

RECORDS = f"""
    SELECT notification_id, received_at, record_index, record ->> '$.eventName' AS event_name,
           TRY_CAST(record ->> '$.eventTime' AS TIMESTAMP) AS event_time,
           record ->> '$.s3.bucket.name' AS bucket_name, record ->> '$.s3.object.key' AS object_key,
           TRY_CAST(record ->> '$.s3.object.size' AS BIGINT) AS size_bytes,
           record ->> '$.s3.object.sequencer' AS sequencer,
           's3://' || bucket_name || '/' || object_key AS object_uri
    FROM (SELECT *, CAST(generate_subscripts(listed, 1) - 1 AS INT) AS record_index, unnest(listed) AS record
          FROM (SELECT notification_id, received_at, json_extract(doc, '$.Records[*]') AS listed
                FROM ({NOTIFICATION_DOCUMENTS})))"""

IS_RAW_FILE = "(starts_with(object_key, 'data/') AND ends_with(object_key, '.parquet'))"

TRIGGERS = f"""
    SELECT * FROM ({RECORDS})
    WHERE starts_with(event_name, 'ObjectCreated:') AND bucket_name IS NOT NULL AND {IS_RAW_FILE}"""
