"""DuckDB SQL equivalents of the queries in :mod:`foliomill.plans.refining`."""

from foliomill.plans.notifications_sql import DISPATCH_DECISIONS
from foliomill.plans.quality_sql import AUDITED_DAYS
from foliomill.plans.shared_sql import (
    DAILY_REFINED,
    END_OF_DAY,
    PARSED,
    parse_quantity_sql,
    refined,
    parse_weight_sql,
)

_RUN_TIME = "TIMESTAMP '2025-05-19 12:00:00'"
_MEASURES = """peso_total_carteira, peso_medio_carteira, quantidade_registros, participacao_maxima,
    participacao_minima, quantidade_teorica_total, quantidade_teorica_media"""
_CLASSES = "classificacao_peso, categoria_quantidade"

_ROWS_BY_LOGGED_RUN = f"""
    SELECT * FROM ({PARSED})
    ASOF JOIN (SELECT started_at, min(run_id) AS run_id FROM etl_runs WHERE run_state = 'SUCCEEDED' GROUP BY 1)
    ON arrived_at <= started_at"""

REFINED_PORTFOLIO = refined(f"SELECT *, {_RUN_TIME} AS run_time FROM ({PARSED})")

REFINED_QUOTES = refined(
    f"""SELECT *, coalesce(prcabert, 1) AS weight, coalesce(voltot, 1000) AS quantity, {_RUN_TIME} AS run_time
        FROM raw_quotes""",
    descriptions="'N/A' AS segmento,",
)

REFINED_CARTEIRA = refined(
    f"""SELECT *, {parse_weight_sql("peso_pct")} AS weight, {parse_quantity_sql("qtd_teorica")} AS quantity,
               {_RUN_TIME} AS run_time
        FROM raw_carteira""",
    keys="acao AS nome_empresa, tipo AS tipo_acao_original, segmento",
    descriptions="",
    partition="acao",
)

REFINED_POSITIONS = refined(
    f"""SELECT *, {parse_weight_sql("qtd_part")} AS weight, CAST(1000 AS DOUBLE) AS quantity, {_RUN_TIME} AS run_time
        FROM raw_positions""",
    keys="papel, fundo",
    descriptions="'N/A' AS segmento, 'EMPRESA_PADRAO' AS nome_empresa, 'TIPO_PADRAO' AS tipo_acao,",
    partition="papel",
)

REFINED_DRIFTING_FILES = refined(f"""
    SELECT cod, asset, type, segment, weight, quantity, {_RUN_TIME} AS run_time FROM ({PARSED})
    UNION ALL
    SELECT cod, asset, type, NULL, coalesce(part, 1), coalesce(theoricalqty, 1000), {_RUN_TIME}
    FROM raw_portfolio_typed""")

FALLBACK_SUMMARY = """
    SELECT cod, asset, type, 1::DOUBLE AS participacao_total, 1::DOUBLE AS participacao_media,
           1 AS quantidade_registros, 1::DOUBLE AS participacao_maxima, 1::DOUBLE AS participacao_minima,
           1000::DOUBLE AS quantidade_teorica_total, 1000::DOUBLE AS quantidade_teorica_media, 'N/A' AS segmento
    FROM raw_portfolio"""

REFINED_BY_DAY = DAILY_REFINED

REFINED_BY_LOGGED_RUN = refined(
    f"SELECT *, started_at AS run_time FROM ({_ROWS_BY_LOGGED_RUN})",
    keys="run_id, cod, asset AS nome_empresa, type AS tipo_acao",
)

REFINED_BY_NOTIFICATION = refined(
    f"""SELECT * FROM ({PARSED})
        ASOF JOIN (SELECT received_at AS run_time, min(notification_id) AS notification_id
                   FROM ({DISPATCH_DECISIONS}) JOIN object_notifications USING (notification_id)
                   WHERE outcome = 'started' GROUP BY 1)
        ON arrived_at <= run_time""",
    keys="notification_id, cod, asset AS nome_empresa, type AS tipo_acao",
)

_REFINED_ON_TIME = refined(
    f"SELECT *, {END_OF_DAY} AS run_time FROM ({PARSED}) WHERE CAST(arrived_at AS DATE) <= data_particao"
)
_GROUP_KEY = "[CAST(partition_date AS VARCHAR), cod, nome_empresa, tipo_acao]"

LATE_MERGE_CHANGES = f"""
    WITH late AS (SELECT [CAST(data_particao AS VARCHAR), cod, asset, type] AS id, count(*) AS late_rows
                  FROM raw_portfolio WHERE CAST(arrived_at AS DATE) > data_particao GROUP BY 1),
         earlier AS (SELECT {_GROUP_KEY} AS id, classificacao_peso AS class_before FROM ({_REFINED_ON_TIME})),
         merged AS (SELECT {_GROUP_KEY} AS id, * FROM ({DAILY_REFINED}))
    SELECT partition_date, cod, nome_empresa, tipo_acao,
           CASE WHEN class_before IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action,
           late_rows, class_before, {_MEASURES}, segmento, {_CLASSES}
    FROM merged JOIN late USING (id) LEFT JOIN earlier USING (id)"""

_RUNS_MERGED_BY_DAY = refined(
    f"""SELECT *, max(started_at) OVER one_day AS run_time, count(DISTINCT run_id) OVER one_day AS generations
        FROM ({_ROWS_BY_LOGGED_RUN})
        WINDOW one_day AS (PARTITION BY CAST(started_at AS DATE), cod, asset, type)""",
    keys="cod, asset AS nome_empresa, type AS tipo_acao, generations",
)

COMPACTED_GENERATIONS = f"""
    SELECT partition_date, cod, nome_empresa, tipo_acao, generations, data_processamento, {_MEASURES},
           segmento, {_CLASSES}
    FROM ({_RUNS_MERGED_BY_DAY})"""

_REFINED_IN_TWO_RUNS = refined(f"""
    SELECT *, CASE WHEN arrived_at < TIMESTAMP '2025-02-01' THEN TIMESTAMP '2025-02-01' ELSE {_RUN_TIME} END
              AS run_time
    FROM ({PARSED})""")

PUBLISHED_PARTITIONS = f"""
    SELECT partition_date, partition_acao, count(*) AS refined_rows,
           CAST(sum(quantidade_registros) AS BIGINT) AS raw_rows, sum(peso_total_carteira) AS weight_total
    FROM ({_REFINED_IN_TWO_RUNS}) GROUP BY ALL"""

ASSET_HISTORY = f"""
    SELECT partition_date, cod, nome_empresa, tipo_acao, {_MEASURES}, {_CLASSES}
    FROM ({DAILY_REFINED})
    WHERE partition_acao = 'DUVRA3' AND partition_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"""

MONTHLY_COMPANY_REPORT = f"""
    SELECT CAST(date_trunc('month', partition_date) AS DATE) AS month_start, cod, nome_empresa,
           count(DISTINCT partition_date) AS days_present, CAST(sum(quantidade_registros) AS BIGINT) AS raw_rows,
           sum(peso_total_carteira) AS weight_total, max(participacao_maxima) AS weight_max,
           sum(quantidade_teorica_total) AS quantity_total
    FROM ({DAILY_REFINED}) GROUP BY ALL"""

_MAINTAINED_TABLE = refined(
    f"""SELECT *, max(own_run) OVER one_day AS run_time, count(DISTINCT own_run) OVER one_day AS generations
        FROM (SELECT *, CASE WHEN data_particao = DATE '2025-04-30' THEN {END_OF_DAY}
                             WHEN arrived_at < TIMESTAMP '2025-02-01' THEN TIMESTAMP '2025-05-19 08:00:00'
                             ELSE {_RUN_TIME} END AS own_run
              FROM ({PARSED}))
        WINDOW one_day AS (PARTITION BY CAST(own_run AS DATE), cod, asset, type)""",
    keys="cod, asset AS nome_empresa, type AS tipo_acao, generations",
)

COMPACTED_AND_BACKFILLED = (
    f"SELECT * EXCLUDE (generations), generations FROM ({_MAINTAINED_TABLE})"
)

TYPED_BY_DAY = refined(
    f"""SELECT *, coalesce(part, 1) AS weight, coalesce(theoricalqty, 1000) AS quantity, {END_OF_DAY} AS run_time
        FROM raw_portfolio_typed""",
    descriptions="'N/A' AS segmento,",
)

REPAIRED_TABLE = f"""
    WITH sound AS (SELECT partition_date FROM ({AUDITED_DAYS}) WHERE verdict = 'ok')
    SELECT *, 'kept' AS origin FROM stored_refined SEMI JOIN sound USING (partition_date)
    UNION ALL
    SELECT *, 'rebuilt' FROM ({TYPED_BY_DAY}) ANTI JOIN sound USING (partition_date)"""
