"""DuckDB SQL equivalents of the final tables produced by :mod:`foliomill.plans.streams`."""

from foliomill.plans.refining_sql import REFINED_PORTFOLIO
from foliomill.plans.shared_sql import LATEST_ROWS_PER_INDEX, PARSED, RECORDS, TRIGGERS

TOTALS_OVER_RUNS = f"""
    SELECT cod, nome_empresa, tipo_acao, quantidade_registros, peso_total_carteira, quantidade_teorica_total,
           participacao_maxima, participacao_minima, segmento
    FROM ({REFINED_PORTFOLIO})"""

CURRENT_MEMBERS = f"""
    SELECT index_code, cod, data_particao, data_processamento, max(weight) AS weight, max(quantity) AS quantity
    FROM ({LATEST_ROWS_PER_INDEX}) WHERE cod IS NOT NULL GROUP BY ALL"""

HOURLY_METRICS = f"""
    SELECT date_trunc('hour', data_processamento) AS hour_start, count(*) AS row_count,
           count(*) FILTER (arrived_at > data_processamento + INTERVAL 1 HOUR) AS late_rows,
           CAST(floor(max(epoch_us(arrived_at) - epoch_us(data_processamento)) / 1e6) AS BIGINT)
               AS max_delay_seconds,
           count(*) - count(weight) AS unreadable_weights
    FROM ({PARSED}) GROUP BY ALL"""

RUN_REQUESTS = (
    f"SELECT DISTINCT bucket_name, object_key, sequencer, object_uri FROM ({TRIGGERS})"
)

TRIGGER_BURSTS = f"""
    WITH moments AS (SELECT bucket_name, regexp_replace(replace(object_key, '%3D', '='), '/[^/]*$', '') AS folder,
                            received_at, count(*) AS records
                     FROM ({TRIGGERS}) GROUP BY ALL),
         marked AS (SELECT *, received_at > lag(received_at) OVER (PARTITION BY bucket_name, folder
                                                                   ORDER BY received_at) + INTERVAL 5 MINUTES AS opens
                    FROM moments),
         numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bucket_name, folder
                                                              ORDER BY received_at) AS burst
                      FROM marked)
    SELECT bucket_name, folder, min(received_at) AS first_at, max(received_at) AS last_at,
           CAST(sum(records) AS BIGINT) AS trigger_count
    FROM numbered GROUP BY bucket_name, folder, burst"""

LIVE_OBJECTS = f"""
    SELECT bucket_name, object_key, sequencer, size_bytes
    FROM (SELECT * REPLACE (replace(object_key, '%3D', '=') AS object_key),
                 starts_with(event_name, 'ObjectRemoved:') AS is_removal
          FROM ({RECORDS}) WHERE object_uri IS NOT NULL AND sequencer IS NOT NULL)
    WHERE is_removal OR starts_with(event_name, 'ObjectCreated:')
    QUALIFY NOT is_removal
        AND row_number() OVER (PARTITION BY bucket_name, object_key
                               ORDER BY sequencer DESC, is_removal DESC, size_bytes DESC NULLS LAST) = 1"""
