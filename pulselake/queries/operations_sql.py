"""DuckDB SQL equivalents of the queries in `operations`."""

from pulselake.queries import shared_sql as shared
from pulselake.queries.labs_sql import PARSED_OBSERVATIONS
from pulselake.queries.marts_sql import simulate_incremental_merges
from pulselake.queries.shared_sql import (
    in_window,
    format_timestamp,
    json_object,
    parse_json_timestamp,
)
from pulselake.queries.wearable_sql import STORED_RECORDS, refreshed_records

_END, _CREATED, _UPDATED = (
    parse_json_timestamp(f"r->>'{field}'")
    for field in ("end", "created_at", "updated_at")
)

# Select the mart columns needed for the control totals. Expects the CTEs `stored` (records with `run` and
# `run_time`) and `parsed` (observations with `run`). Unhashed key values are used in place of surrogate keys.
_MART_ENTRIES = f"""
SELECT run, 'sleep_sessions' AS mart, user_id::VARCHAR AS user_id, record_key AS key, start_time AS happened,
    trunc(round((epoch_us({_END}) - epoch_us(start_time)) / 1e6) / 60) AS amount
FROM stored WHERE resource = 'sleeps'
UNION ALL
SELECT run, 'workouts', user_id::VARCHAR, record_key, start_time, (r->>'$.score.kilojoule')::DOUBLE / 4.184
FROM stored WHERE resource = 'workouts'
UNION ALL
SELECT run, 'vitals', user_id::VARCHAR, concat(user_id, member, {format_timestamp("measured")}), measured,
    (r->>('$.score.' || member))::DOUBLE AS value
FROM (
    SELECT *, coalesce({_CREATED}, {_UPDATED}, run_time) AS measured, unnest({shared.VITAL_FIELDS}) AS member
    FROM stored WHERE resource = 'recoveries')
WHERE value IS NOT NULL
UNION ALL
SELECT run, 'lab_results', patient_id, patient_id, NULL, reference_high FROM parsed"""

_CONTROL_TOTALS = """mart, user_id, count(*) AS row_count, count(DISTINCT key) AS key_count,
    count(*) - count(happened) AS null_times, max(happened) AS latest_time, sum(amount) AS total"""

FULL_REFRESH = f"""
WITH stored AS MATERIALIZED (SELECT *, 1 AS run, {shared.RUN_TIME} AS run_time FROM {STORED_RECORDS}),
parsed AS (SELECT *, 1 AS run FROM {PARSED_OBSERVATIONS})
SELECT {_CONTROL_TOTALS} FROM ({_MART_ENTRIES}) GROUP BY ALL"""

DAILY_UPDATE = f"""
WITH loads AS MATERIALIZED (
    SELECT batch_no, max(landed) AS run_time, row_number() OVER (ORDER BY batch_no) AS run
    FROM (SELECT batch_no, fetched_at AS landed FROM api_pages UNION ALL SELECT batch_no, uploaded_at FROM lab_files)
    GROUP BY batch_no),
stored AS MATERIALIZED (FROM {refreshed_records("loads")} JOIN loads USING (run)),
parsed AS MATERIALIZED (SELECT o.*, run FROM {PARSED_OBSERVATIONS} o JOIN loads ON o.batch_no <= loads.batch_no)
SELECT {_CONTROL_TOTALS} FROM ({simulate_incremental_merges(f"({_MART_ENTRIES})", "mart, key", "happened", per="mart")})
GROUP BY ALL"""

BOOTSTRAP_TABLES = """
SELECT *, if(table_name = 'user_identity', (SELECT count(*) FROM known_identities), 0) AS row_count
FROM (
    SELECT 'wearable_raw' AS layer,
        unnest(['user_basic_profile', 'user_body_measurement', 'cycles', 'sleeps', 'recoveries', 'workouts'])
            AS table_name
    UNION ALL SELECT 'lab_raw', unnest(['patient', 'observations', 'lab_pdfs'])
    UNION ALL SELECT 'unified',
        unnest(['user_identity', 'sleep_sessions', 'workouts', 'biometrics_vitals', 'lab_results']))"""

WINDOW_DELETE = f"""
SELECT * FROM (
    SELECT 'cycles' AS resource, id::VARCHAR AS record_key, user_id, start_time FROM {shared.CURRENT_CYCLES}
    UNION ALL SELECT 'sleeps', id, user_id, start_time FROM {shared.CURRENT_SLEEPS}
    UNION ALL SELECT 'workouts', id, user_id, start_time FROM {shared.CURRENT_WORKOUTS})
WHERE {in_window("start_time")} IS NOT TRUE
UNION ALL
SELECT 'recoveries', cycle_id::VARCHAR, user_id, NULL FROM {shared.CURRENT_RECOVERIES}
WHERE cycle_id NOT IN (SELECT id FROM {shared.CURRENT_CYCLES} WHERE {in_window("start_time")})"""

TABLE_RESET = f"""
SELECT 'user_basic_profile' AS table_name, count(*) AS rows_before, count(*) AS rows_after_activity,
    0::BIGINT AS rows_after_full
FROM {shared.CURRENT_PROFILES}
UNION ALL SELECT 'user_body_measurement', least(count(*), 1), least(count(*), 1), 0 FROM body_records
UNION ALL SELECT 'cycles', count(*), 0, 0 FROM {shared.CURRENT_CYCLES}
UNION ALL SELECT 'sleeps', count(*), 0, 0 FROM {shared.CURRENT_SLEEPS}
UNION ALL SELECT 'recoveries', count(*), 0, 0 FROM {shared.CURRENT_RECOVERIES}
UNION ALL SELECT 'workouts', count(*), 0, 0 FROM {shared.CURRENT_WORKOUTS}
UNION ALL SELECT 'observations', count(*), count(*), count(*) FROM {shared.CURRENT_OBSERVATIONS}"""

CUSTOM_SOURCE_INGEST = f"""
SELECT event_type AS resource, user_id, k, event_id, value, count(*) OVER same_key AS deliveries
FROM (
    SELECT *, {json_object("props")} AS doc,
        CASE WHEN json_type(doc, '$.k') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc->>'k' AS BIGINT) END AS k
    FROM events)
WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND k IS NOT NULL
WINDOW same_key AS (PARTITION BY event_type, user_id, k)
QUALIFY row_number() OVER (same_key ORDER BY ts DESC NULLS LAST, event_id DESC, value DESC NULLS LAST) = 1"""
