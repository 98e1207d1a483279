"""DuckDB SQL equivalents of the queries in :mod:`foliomill.plans.notifications`."""

from foliomill.plans.shared_sql import (
    IS_RAW_FILE,
    NOTIFICATION_DOCUMENTS,
    RECORDS,
    TRIGGERS,
)

NOTIFICATION_RECORDS = f"SELECT * EXCLUDE (received_at) FROM ({RECORDS})"

DISPATCH_DECISIONS = f"""
    WITH deciding AS (SELECT * FROM ({RECORDS}) WHERE object_uri IS NULL OR {IS_RAW_FILE}
                      QUALIFY row_number() OVER (PARTITION BY notification_id ORDER BY record_index) = 1),
         decided AS (SELECT *, CASE WHEN json_type(doc, '$.Records') IS DISTINCT FROM 'ARRAY' THEN 'error'
                                    WHEN record_index IS NULL THEN 'ignored'
                                    WHEN object_uri IS NULL THEN 'error'
                                    ELSE 'started' END AS outcome
                     FROM ({NOTIFICATION_DOCUMENTS}) LEFT JOIN deciding USING (notification_id))
    SELECT notification_id, CASE WHEN outcome = 'error' THEN 500 ELSE 200 END AS status_code, outcome,
           CASE WHEN outcome = 'started' THEN bucket_name END AS source_bucket,
           CASE WHEN outcome = 'started' THEN object_key END AS source_key,
           CASE WHEN outcome = 'started' THEN record_index END AS record_index
    FROM decided"""

DAILY_FILTER_COUNTS = f"""
    SELECT CAST(received_at AS DATE) AS received_date, bucket_name,
           CASE WHEN event_name IS NULL OR object_uri IS NULL THEN 'incomplete'
                WHEN NOT starts_with(event_name, 'ObjectCreated:') THEN 'other_event'
                WHEN NOT starts_with(object_key, 'data/') THEN 'other_prefix'
                WHEN NOT ends_with(object_key, '.parquet') THEN 'other_suffix'
                ELSE 'passed' END AS verdict,
           count(*) AS record_count, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
    FROM ({RECORDS}) GROUP BY ALL"""

RECONCILED_OBJECTS = f"""
    WITH files AS (SELECT source_key AS object_key, count(DISTINCT data_processamento) AS versions
                   FROM raw_portfolio GROUP BY 1),
         announced AS (SELECT replace(object_key, '%3D', '=') AS object_key, count(*) AS records,
                              count(DISTINCT [sequencer]) AS sequencers
                       FROM ({TRIGGERS}) WHERE bucket_name = 'example-raw-zone' GROUP BY 1)
    SELECT object_key, coalesce(versions, 0) AS file_versions, coalesce(records, 0) AS deliveries,
           coalesce(sequencers, 0) AS distinct_events,
           CASE WHEN versions IS NULL THEN 'no_file' WHEN records IS NULL THEN 'not_notified'
                WHEN versions <> sequencers THEN 'count_differs' ELSE 'matched' END AS verdict
    FROM files FULL JOIN announced USING (object_key)"""

FILE_STATUS = """
    WITH files AS (SELECT source_key, arrived_at, count(*) AS row_count FROM raw_portfolio GROUP BY ALL),
         successes AS (SELECT started_at AS succeeded_at, min(run_id) AS run_id
                       FROM etl_runs WHERE run_state = 'SUCCEEDED' GROUP BY 1)
    SELECT source_key, arrived_at, row_count, run_id,
           CASE WHEN run_id IS NULL THEN 'pending' ELSE 'processed' END AS file_state,
           (epoch_us(succeeded_at) - epoch_us(arrived_at)) // 1000000 AS wait_seconds,
           (SELECT count(*) FROM etl_runs
            WHERE run_state IN ('FAILED', 'TIMEOUT') AND started_at >= arrived_at
              AND (succeeded_at IS NULL OR started_at < succeeded_at)) AS failed_runs
    FROM files ASOF LEFT JOIN successes ON arrived_at <= succeeded_at"""

BACKLOG_AT_RUNS = """
    WITH files AS (SELECT arrived_at, count(*) AS row_count FROM raw_portfolio GROUP BY source_key, arrived_at),
         runs AS (SELECT *, coalesce(max(started_at) OVER earlier, '-infinity') AS last_start,
                         coalesce(max(started_at) FILTER (run_state = 'SUCCEEDED') OVER earlier, '-infinity')
                             AS last_success
                  FROM etl_runs WINDOW earlier AS (ORDER BY started_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
    SELECT run_id, started_at, run_state, count(*) FILTER (arrived_at > last_start) AS new_files,
           CAST(coalesce(sum(row_count) FILTER (arrived_at > last_start), 0) AS BIGINT) AS new_rows,
           count(arrived_at) AS waiting_files, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS waiting_rows,
           (epoch_us(started_at) - epoch_us(min(arrived_at))) // 1000000 AS longest_wait_seconds
    FROM runs LEFT JOIN files ON arrived_at > last_success AND arrived_at <= started_at
    GROUP BY run_id, started_at, run_state"""
