"""DuckDB SQL equivalents of the queries in `marts`."""

from pulselake.queries.shared_sql import (
    CURRENT_OBSERVATIONS,
    CURRENT_RECOVERIES,
    CURRENT_SLEEPS,
    CURRENT_WORKOUTS,
    EPOCH,
    OBSERVATION_DELIVERIES,
    RECOVERY_DELIVERIES,
    RUN_TIME,
    SLEEP_DELIVERIES,
    WORKOUT_DELIVERIES,
    select_unpivoted_vitals,
    format_timestamp,
    select_latest_per_key,
)

SLEEP_SESSION_COLUMNS = """id AS sleep_id, user_id, start_time, end_time,
    trunc(round((epoch_us(end_time) - epoch_us(start_time)) / 1e6) / 60)::INT AS duration_minutes,
    score.sleep_efficiency_percentage AS efficiency_pct, score.respiratory_rate,
    trunc(score.stage_summary.total_rem_sleep_time_milli / 60000)::INT AS rem_minutes,
    trunc(score.stage_summary.total_slow_wave_sleep_time_milli / 60000)::INT AS deep_minutes,
    trunc(score.stage_summary.total_light_sleep_time_milli / 60000)::INT AS light_minutes,
    trunc(score.stage_summary.total_awake_time_milli / 60000)::INT AS awake_minutes"""

WORKOUT_COLUMNS = """id AS workout_id, user_id, start_time, end_time, sport_name AS sport,
    score.kilojoule / 4.184 AS calories, round(score.average_heart_rate)::INT AS avg_heart_rate,
    round(score.max_heart_rate)::INT AS max_heart_rate"""

STAGED_WORKOUT_MEASURES = """start_time, end_time, sport_name AS sport,
    round(score.average_heart_rate)::INT AS average_hr, round(score.max_heart_rate)::INT AS max_hr,
    score.strain, score.kilojoule AS energy_kj, score.distance_meter AS distance_m,
    score.altitude_gain_meter AS altitude_gain_m, score.altitude_change_meter AS altitude_change_m"""

# DuckDB also uses the shortest round-trip representation, but only switches to scientific notation at 1e16.
_NUMBER_TEXT = r"""CASE
    WHEN value_num = 0 THEN '0'
    WHEN abs(value_num) >= 1e15 AND abs(value_num) < 1e16
        THEN regexp_replace(regexp_replace(value_num::VARCHAR, '(\d)(\d+)\.', '\1.\2'), '\.?0*$', '') || 'e+15'
    ELSE regexp_replace(value_num::VARCHAR, '\.0$', '')
END"""

LAB_RESULT_COLUMNS = f"""
    md5(concat(patient_id, '-', coalesce({format_timestamp("effective_datetime")}, 'na'), '-', coalesce(code, 'na')))
        AS lab_result_key,
    patient_id AS user_id, effective_datetime AS collected_at, code, code_display AS test_name,
    coalesce({_NUMBER_TEXT}, value_text) AS value_text, unit, reference_low, reference_high, abnormal_flag"""


def vital_columns(default_timestamp: str) -> str:
    """Return the vitals mart's select list, using `default_timestamp` where `measured_at` is null."""
    return f"""user_id, coalesce(measured_at, {default_timestamp}) AS measure_time, metric, value, unit, 'wearable' AS source,
        md5(concat(user_id, '-', metric, '-', {format_timestamp("measure_time")})) AS vital_key"""


STAGE_WORKOUTS = (
    f"SELECT id AS raw_id, user_id, {STAGED_WORKOUT_MEASURES} FROM {CURRENT_WORKOUTS}"
)
MART_SLEEP_SESSIONS = f"SELECT {SLEEP_SESSION_COLUMNS} FROM {CURRENT_SLEEPS}"
MART_WORKOUTS = f"SELECT {WORKOUT_COLUMNS} FROM {CURRENT_WORKOUTS}"
MART_VITALS = f"SELECT {vital_columns(RUN_TIME)} FROM {select_unpivoted_vitals(CURRENT_RECOVERIES)}"
MART_LAB_RESULTS = f"SELECT {LAB_RESULT_COLUMNS} FROM {CURRENT_OBSERVATIONS}"

# Mart name -> (query, columns to check). The key column comes first and the timestamp column last.
CHECKED_MARTS = {
    "sleep_sessions": (MART_SLEEP_SESSIONS, ("sleep_id", "user_id", "start_time")),
    "workouts": (MART_WORKOUTS, ("workout_id", "user_id", "start_time")),
    "vitals": (MART_VITALS, ("vital_key", "metric", "measure_time")),
    "lab_results": (MART_LAB_RESULTS, ("lab_result_key", "user_id", "collected_at")),
}


def simulate_incremental_merges(
    candidates_sql: str,
    merge_key: str,
    watermark_column: str,
    per: str = "1",
    lookback_days: int = 0,
) -> str:
    """Return a query that replays the watermark-based merges to produce the final mart.

    `candidates_sql` must provide the candidate rows for every run, with the run number in `run`.
    """
    return f"""
    WITH RECURSIVE candidates AS MATERIALIZED (SELECT *, {per} AS owner FROM {candidates_sql}),
    mart AS (
        SELECT 1::BIGINT AS after_run, c.* FROM (SELECT 1) LEFT JOIN candidates c ON c.run = 1
        UNION ALL (
            WITH taken AS (
                SELECT c.* FROM candidates c
                LEFT JOIN (SELECT owner, max({watermark_column}) AS mark FROM mart GROUP BY owner) m
                    ON m.owner IS NOT DISTINCT FROM c.owner
                WHERE c.run = (SELECT max(after_run) + 1 FROM mart)
                    AND c.{watermark_column} > coalesce(mark, {EPOCH}) - INTERVAL {24 * lookback_days} HOURS)
            SELECT run, * FROM taken
            UNION ALL
            SELECT * REPLACE (after_run + 1 AS after_run) FROM mart ANTI JOIN taken USING ({merge_key})
            WHERE after_run < (SELECT max(run) FROM candidates)))
    SELECT * EXCLUDE (after_run, run, owner) FROM mart
    WHERE run IS NOT NULL AND after_run = (SELECT max(run) FROM candidates)"""


def _select_latest_per_run(table: str, deliveries_sql: str, key: str) -> str:
    runs_sql = f"""(
        SELECT batch_no AS loaded_batch, max(received_at) AS run_time, row_number() OVER (ORDER BY batch_no) AS run
        FROM {table} GROUP BY batch_no)"""
    return select_latest_per_key(
        f"{deliveries_sql} JOIN {runs_sql} ON batch_no <= loaded_batch", f"run, {key}"
    )


_SLEEPS_PER_RUN = f"""(
    SELECT run, {SLEEP_SESSION_COLUMNS}, loaded_batch
    FROM {_select_latest_per_run("sleep_records", SLEEP_DELIVERIES, "id")})"""
_WORKOUTS_PER_RUN = f"""(
    SELECT run, {WORKOUT_COLUMNS}, loaded_batch
    FROM {_select_latest_per_run("workout_records", WORKOUT_DELIVERIES, "id")})"""
_VITALS_PER_RUN = f"""(
    SELECT run, {vital_columns("run_time")}, loaded_batch
    FROM {select_unpivoted_vitals(_select_latest_per_run("recovery_records", RECOVERY_DELIVERIES, "cycle_id"))})"""
_LAB_RESULTS_PER_RUN = f"""(
    SELECT run, {LAB_RESULT_COLUMNS}, loaded_batch
    FROM {_select_latest_per_run("observation_feed", OBSERVATION_DELIVERIES, "id")})"""

MART_SLEEP_SESSIONS_INCREMENTAL = simulate_incremental_merges(
    _SLEEPS_PER_RUN, "sleep_id", "start_time"
)
MART_WORKOUTS_INCREMENTAL = simulate_incremental_merges(
    _WORKOUTS_PER_RUN, "workout_id", "start_time"
)
MART_VITALS_INCREMENTAL = simulate_incremental_merges(
    _VITALS_PER_RUN, "vital_key", "measure_time"
)
MART_LAB_RESULTS_INCREMENTAL = simulate_incremental_merges(
    _LAB_RESULTS_PER_RUN, "lab_result_key", "collected_at"
)
MART_PER_USER_MARK = simulate_incremental_merges(
    _SLEEPS_PER_RUN, "sleep_id", "start_time", per="user_id"
)
MART_LOOKBACK_MERGE = simulate_incremental_merges(
    _WORKOUTS_PER_RUN, "workout_id", "start_time", lookback_days=7
)

MART_DRIFT_AUDIT = f"""
WITH incremental AS MATERIALIZED ({MART_SLEEP_SESSIONS_INCREMENTAL}),
differing AS ({MART_SLEEP_SESSIONS} EXCEPT SELECT * EXCLUDE (loaded_batch) FROM incremental)
SELECT sleep_id, if(loaded_batch IS NULL, 'missing', 'stale') AS drift, d.user_id, d.start_time, loaded_batch,
    s.batch_no AS latest_batch
FROM differing d LEFT JOIN incremental USING (sleep_id) JOIN {CURRENT_SLEEPS} s ON s.id = sleep_id"""

_FIRST_LOAD_WORKOUTS = (
    f"{WORKOUT_DELIVERIES} WHERE batch_no = (SELECT min(batch_no) FROM workout_records)"
)

APPEND_NEW_COLUMNS = f"""
WITH old AS (SELECT {WORKOUT_COLUMNS}, 1 AS model_version FROM {select_latest_per_key(_FIRST_LOAD_WORKOUTS, "id")}),
new AS (
    SELECT {WORKOUT_COLUMNS}, score.strain, score.distance_meter AS distance_m, 2 AS model_version
    FROM {CURRENT_WORKOUTS} WHERE start_time > (SELECT coalesce(max(start_time), {EPOCH}) FROM old))
SELECT * FROM old ANTI JOIN new USING (workout_id)
UNION ALL BY NAME SELECT * EXCLUDE (max_heart_rate) FROM new"""


def _select_check_results(
    mart_name: str, mart_sql: str, columns: tuple[str, ...]
) -> str:
    null_counts_sql = ", ".join(f"count(*) - count({column})" for column in columns)
    duplicate_key_count_sql = f"(SELECT count(*) FROM (SELECT 1 FROM checked GROUP BY {columns[0]} HAVING count({columns[0]}) > 1))"
    return f"""(
        WITH checked AS ({mart_sql})
        SELECT '{mart_name}' AS mart, unnest({[*columns, columns[0]]}) AS column_name,
            unnest(['not_null', 'not_null', 'not_null', 'unique']) AS check_name,
            count(*) AS rows_checked, unnest([{null_counts_sql}, {duplicate_key_count_sql}]) AS failures
        FROM checked)"""


MART_CHECKS = f"""
SELECT *, failures = 0 AS passed
FROM ({" UNION ALL ".join(_select_check_results(mart_name, *check_spec) for mart_name, check_spec in CHECKED_MARTS.items())})"""
