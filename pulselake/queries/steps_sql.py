"""DuckDB statements for the queries in `steps`."""

from pulselake.queries import shared_sql as shared
from pulselake.queries import wearable_sql
from pulselake.queries.canonical_sql import (
    VITAL_CANDIDATES,
    select_identities,
    select_wearable_user_references,
)
from pulselake.queries.labs_sql import (
    DOCUMENTS,
    OBSERVATION_COLUMNS,
    REPORT_FILES,
    result_lines,
)
from pulselake.queries.marts_sql import (
    CHECKED_MARTS,
    LAB_RESULT_COLUMNS,
    MART_LAB_RESULTS,
    MART_SLEEP_SESSIONS,
)

RESOURCE_ROUTE = f"""
SELECT page_id, position, resource,
    'wearable_raw.' || CASE resource WHEN 'profile' THEN 'user_basic_profile' WHEN 'body' THEN 'user_body_measurement'
        ELSE resource END AS table_name
FROM {shared.PAGE_RECORDS}"""

TIME_WINDOW_FILTER = (
    f"SELECT page_id, position, resource FROM {wearable_sql.RECORDS_IN_WINDOW}"
)
INGEST_SUMMARY = wearable_sql.INGEST_SUMMARY


def _select_flattened_records(resource: str) -> str:
    columns = wearable_sql.TYPED_COLUMNS[resource]
    return f"SELECT page_id, position, {columns} FROM {shared.LOADABLE_RECORDS} WHERE resource = '{resource}'"


FLATTEN_PROFILE = _select_flattened_records("profile")
FLATTEN_BODY = _select_flattened_records("body")
FLATTEN_CYCLES = _select_flattened_records("cycles")
FLATTEN_SLEEPS = _select_flattened_records("sleeps")
FLATTEN_RECOVERIES = _select_flattened_records("recoveries")
FLATTEN_WORKOUTS = _select_flattened_records("workouts")
FLATTEN_PATIENTS = f"SELECT seq, id, payload AS raw FROM {shared.PATIENT_DELIVERIES}"
FLATTEN_OBSERVATIONS = (
    f"SELECT seq, {OBSERVATION_COLUMNS} FROM {shared.OBSERVATION_DELIVERIES}"
)

DECLARED_TABLE_SCAN = "SELECT * FROM known_identities"

_FIRST_CYCLES = shared.select_first_per_key(shared.CYCLE_DELIVERIES, "id")

UPSERT_LATEST = f"""
SELECT id, c.user_id, c.score_state, c.score.strain AS cycle_strain,
    f.received_at AS created_at, c.received_at AS updated_at
FROM {shared.CURRENT_CYCLES} c JOIN {_FIRST_CYCLES} f USING (id)"""

UPSERT_SINGLETON = """
SELECT height_meter, weight_kilogram, round(max_heart_rate)::INT AS max_heart_rate, received_at AS updated_at
FROM body_records ORDER BY batch_no DESC, seq DESC LIMIT 1"""

INSERT_IF_ABSENT = (
    f"SELECT id, score_state, score.strain AS cycle_strain, seq FROM {_FIRST_CYCLES}"
)

RECOVERY_CASCADE_DELETE = f"""
SELECT cycle_id, user_id FROM {shared.CURRENT_RECOVERIES}
WHERE cycle_id IN (SELECT id FROM {shared.CURRENT_CYCLES} WHERE {shared.in_window("start_time")})"""

STAGE_SLEEPS = f"SELECT sleep_id AS raw_id, * EXCLUDE (sleep_id, duration_minutes) FROM ({MART_SLEEP_SESSIONS})"

STAGE_RECOVERIES = f"""
SELECT cycle_id AS raw_id, user_id, measured_at AS measure_time, score.recovery_score,
    score.resting_heart_rate AS resting_hr, score.hrv_rmssd_milli AS hrv_rmssd, score.spo2_percentage AS spo2_pct,
    score.skin_temp_celsius
FROM {shared.CURRENT_RECOVERIES}"""

STAGE_OBSERVATIONS = f"""
SELECT id AS raw_id, patient_id, code, code_display AS test_name, effective_datetime AS collected_at, value_num,
    value_text, unit, reference_low, reference_high, abnormal_flag
FROM {shared.CURRENT_OBSERVATIONS}"""

VITALS_UNPIVOT = f"""
SELECT cycle_id AS raw_id, user_id, measured_at AS measure_time, metric, value, unit
FROM {shared.select_unpivoted_vitals(shared.CURRENT_RECOVERIES)}"""

HIGH_WATER_MARK = " UNION ALL ".join(
    f"SELECT '{mart}' AS mart, coalesce(max({columns[-1]}), {shared.EPOCH}) AS mark FROM ({query})"
    for mart, (query, columns) in CHECKED_MARTS.items()
)


def _select_first_load_snapshot(source_sql: str, table: str) -> str:
    return shared.select_latest_per_key(
        f"{source_sql} WHERE batch_no = (SELECT min(batch_no) FROM {table})", "id"
    )


HIGH_WATER_FILTER = f"""
SELECT id AS sleep_id, user_id, start_time FROM {shared.CURRENT_SLEEPS}
WHERE start_time > (
    SELECT coalesce(max(start_time), {shared.EPOCH})
    FROM {_select_first_load_snapshot(shared.SLEEP_DELIVERIES, "sleep_records")})"""

INCREMENTAL_MERGE = f"""
WITH old AS (SELECT {LAB_RESULT_COLUMNS} FROM {_select_first_load_snapshot(shared.OBSERVATION_DELIVERIES, "observation_feed")}),
new AS (FROM ({MART_LAB_RESULTS}) WHERE collected_at > (SELECT coalesce(max(collected_at), {shared.EPOCH}) FROM old))
SELECT *, 1 AS run FROM old ANTI JOIN new USING (lab_result_key) UNION ALL SELECT *, 2 FROM new"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{mart}' AS mart, {columns[0]} AS mart_key, '{column}' AS column_name FROM ({query}) WHERE {column} IS NULL"
    for mart, (query, columns) in CHECKED_MARTS.items()
    for column in columns
)

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT '{mart}' AS mart, {columns[0]} AS mart_key, count(*) AS occurrences
    FROM ({query}) GROUP BY mart_key HAVING occurrences > 1"""
    for mart, (query, columns) in CHECKED_MARTS.items()
)

IDENTITY_ATTACH = f"""
SELECT id AS workout_id, user_id::VARCHAR AS source_user_id, internal_user_id
FROM {shared.CURRENT_WORKOUTS} LEFT JOIN {select_identities(select_wearable_user_references("workout_records"))} users
    ON users.source_system = 'wearable' AND users.source_user_id = user_id::VARCHAR"""

_VITAL_COLUMNS = (
    "seq, raw_source_id, type, source_user_id, recorded_at, value_num, unit"
)
CANONICAL_RESPIRATORY_VITALS = (
    f"SELECT {_VITAL_COLUMNS} FROM {VITAL_CANDIDATES} WHERE resource = 'sleeps'"
)
CANONICAL_RECOVERY_VITALS = (
    f"SELECT {_VITAL_COLUMNS} FROM {VITAL_CANDIDATES} WHERE resource = 'recoveries'"
)
CANONICAL_VITALS_UNION = f"SELECT resource, {_VITAL_COLUMNS} FROM {VITAL_CANDIDATES}"

REPORT_VALUES = f"""
SELECT file_id, page_no, line_no, value_cell, value_num, value_text, unit, abnormal_flag
FROM {result_lines(REPORT_FILES)}"""

REPORT_RANGES = f"""
SELECT file_id, page_no, line_no, range_cell, reference_low, reference_high FROM {result_lines(REPORT_FILES)}"""

MARK_PARSED = f"SELECT sha256, CASE WHEN pages IS NOT NULL THEN {shared.RUN_TIME} END AS parsed_at FROM {DOCUMENTS}"
