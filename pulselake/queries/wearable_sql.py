"""DuckDB SQL statements for the queries in `wearable`."""

from pulselake.queries.shared_sql import (
    COLLECTIONS,
    LOADABLE_RECORDS,
    PAGE_RECORDS,
    PAGES,
    day,
    in_window,
    parse_json_timestamp,
    select_latest_per_key,
)


def _json_fields(prefix: str, parent_path: str, sql_type: str, field_names: str) -> str:
    return ", ".join(
        f"(r->>'{parent_path}.{name}')::{sql_type} AS {prefix}{name}"
        for name in field_names.split()
    )


def _heart_rate_columns(prefix: str) -> str:
    field_names = ("average_heart_rate", "max_heart_rate")
    return ", ".join(
        f"round((r->>'$.score.{name}')::DOUBLE)::INT AS {prefix}{name}"
        for name in field_names
    )


_INTERVAL_COLUMNS = "start_time, " + parse_json_timestamp("r->>'end'") + " AS end_time"
_SCORE_COLUMNS = (
    "score_state, coalesce(len(json_keys(r, '$.score')), 0) > 0 AS has_score"
)
_SLEEP_PERCENTAGE_FIELDS = "sleep_efficiency_percentage sleep_consistency_percentage sleep_performance_percentage"
_SLEEP_NEED_FIELDS = "baseline_milli need_from_sleep_debt_milli need_from_recent_strain_milli need_from_recent_nap_milli"
_SLEEP_STAGE_FIELDS = """total_awake_time_milli total_in_bed_time_milli total_no_data_time_milli total_rem_sleep_time_milli
    total_light_sleep_time_milli total_slow_wave_sleep_time_milli"""
_VITAL_FIELDS = "resting_heart_rate hrv_rmssd_milli spo2_percentage skin_temp_celsius"
_WORKOUT_TRACKING_FIELDS = (
    "percent_recorded distance_meter altitude_gain_meter altitude_change_meter"
)
_HEART_RATE_ZONE_FIELDS = "zone_zero_milli zone_one_milli zone_two_milli zone_three_milli zone_four_milli zone_five_milli"

# The select list that flattens a JSON record `r` into typed columns, keyed by resource.
TYPED_COLUMNS = {
    "profile": f"user_id, {_json_fields('', '$', 'VARCHAR', 'email first_name last_name')}",
    "body": f"""{_json_fields("", "$", "DOUBLE", "height_meter weight_kilogram")},
        round((r->>'max_heart_rate')::DOUBLE)::INT AS max_heart_rate""",
    "cycles": f"""record_key::BIGINT AS id, user_id, {_INTERVAL_COLUMNS}, {_SCORE_COLUMNS},
        {_json_fields("cycle_", "$.score", "DOUBLE", "strain kilojoule")}, {_heart_rate_columns("cycle_")}""",
    "sleeps": f"""record_key AS id, (r->>'cycle_id')::BIGINT AS cycle_id, user_id, {_INTERVAL_COLUMNS},
        (r->>'nap')::BOOLEAN AS nap, {_SCORE_COLUMNS},
        {_json_fields("sleep_", "$.score", "DOUBLE", "respiratory_rate")},
        {_json_fields("", "$.score", "DOUBLE", _SLEEP_PERCENTAGE_FIELDS)},
        {_json_fields("sleep_needed_", "$.score.sleep_needed", "BIGINT", _SLEEP_NEED_FIELDS)},
        {_json_fields("sleep_stage_", "$.score.stage_summary", "INT", "disturbance_count sleep_cycle_count")},
        {_json_fields("sleep_stage_", "$.score.stage_summary", "BIGINT", _SLEEP_STAGE_FIELDS)}""",
    "recoveries": f"""record_key::BIGINT AS cycle_id, lower(r->>'sleep_id') AS sleep_id, user_id, {_SCORE_COLUMNS},
        (r->>'$.score.recovery_score')::DOUBLE AS recovery_score_value,
        {_json_fields("recovery_", "$.score", "DOUBLE", _VITAL_FIELDS)},
        {_json_fields("recovery_", "$.score", "BOOLEAN", "user_calibrating")}""",
    "workouts": f"""record_key AS id, (r->>'v1_id')::BIGINT AS v1_id, user_id, r->>'sport_name' AS sport_name,
        {_INTERVAL_COLUMNS}, {_SCORE_COLUMNS},
        {_json_fields("workout_", "$.score", "DOUBLE", "strain kilojoule")}, {_heart_rate_columns("workout_")},
        {_json_fields("workout_", "$.score", "DOUBLE", _WORKOUT_TRACKING_FIELDS)},
        {_json_fields("", "$.score.zone_durations", "BIGINT", _HEART_RATE_ZONE_FIELDS)}""",
}

_TIMESTAMPED_RECORDS = f"""(
    SELECT *, first(fetched_at) OVER (PARTITION BY resource, record_key ORDER BY batch_no, seq) AS created_at,
        fetched_at AS updated_at
    FROM {LOADABLE_RECORDS})"""
STORED_RECORDS = select_latest_per_key(_TIMESTAMPED_RECORDS, "resource, record_key")


def _raw_table_sql(
    resource: str, timestamp_columns: str = "created_at, updated_at"
) -> str:
    return f"SELECT {TYPED_COLUMNS[resource]}, {timestamp_columns} FROM {STORED_RECORDS} WHERE resource = '{resource}'"


LOAD_PROFILES = _raw_table_sql("profile", "updated_at")
LOAD_CYCLES = _raw_table_sql("cycles")
LOAD_SLEEPS = _raw_table_sql("sleeps")
LOAD_RECOVERIES = _raw_table_sql("recoveries")
LOAD_WORKOUTS = _raw_table_sql("workouts")

LOAD_BODY_MEASUREMENT = f"""
SELECT account_id, {TYPED_COLUMNS["body"]}, fetched_at AS updated_at,
    row_number() OVER (ORDER BY batch_no DESC, page_id DESC) = 1 AS is_latest
FROM {select_latest_per_key(f"{PAGE_RECORDS} WHERE resource = 'body'", "account_id")}"""

PAGE_ENVELOPE_SCAN = f"SELECT page_id, position, batch_no, resource, record_key, r::VARCHAR AS raw FROM {PAGE_RECORDS}"

REQUIRED_FIELD_SPLIT = f"""
SELECT page_id, position, resource, account_id, reason FROM {PAGE_RECORDS} WHERE reason IS NOT NULL"""

INGEST_SUMMARY = f"""
SELECT resource, count(position) AS records_fetched, count(position) - count(reason) AS records_loaded,
    (SELECT count(*) FROM {PAGES} p WHERE p.resource = known.resource AND doc IS NULL) AS bad_pages,
    if(count(reason) = 0, 'success', 'error') AS status,
    first(reason ORDER BY batch_no, seq) FILTER (reason IS NOT NULL) AS error
FROM (SELECT unnest(['profile', 'body', 'cycles', 'sleeps', 'recoveries', 'workouts']) AS resource) known
LEFT JOIN {PAGE_RECORDS} USING (resource)
GROUP BY resource"""

WEARABLE_INGEST = f"""
SELECT *, (SELECT count(*) FROM {STORED_RECORDS} s WHERE s.resource = report.resource) AS rows_stored
FROM ({INGEST_SUMMARY}) report"""

RECORDS_IN_WINDOW = f"""(
    FROM {PAGE_RECORDS}
    WHERE resource IN ('profile', 'body') OR {in_window("start_time")} OR (resource = 'recoveries' AND record_key IN (
        SELECT record_key FROM {LOADABLE_RECORDS} WHERE resource = 'cycles' AND {in_window("start_time")})))"""

WEARABLE_WINDOW_INGEST = f"""
SELECT resource, record_key, user_id, start_time, page_id
FROM {select_latest_per_key(f"{RECORDS_IN_WINDOW} WHERE reason IS NULL", "resource, record_key")}
WHERE resource NOT IN ('body', 'workouts')"""

WEARABLE_INGEST_RESTART = f"""
SELECT resource, record_key, user_id, page_id, created_at, updated_at FROM {STORED_RECORDS} WHERE resource <> 'body'"""


def refreshed_records(batches: str) -> str:
    """Build a subquery of the activity records stored after each daily run, with a 1-based `run` number."""
    return f"""(
    WITH RECURSIVE runs AS MATERIALIZED (
        SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS run FROM (SELECT DISTINCT batch_no FROM {batches})),
    delivered AS MATERIALIZED (
        SELECT run, resource, record_key, user_id, start_time, score_state, page_id, account_id, r
        FROM {select_latest_per_key(LOADABLE_RECORDS, "batch_no, resource, record_key")} JOIN runs USING (batch_no)
        WHERE resource IN {COLLECTIONS}),
    refreshed AS MATERIALIZED (
        SELECT DISTINCT run, resource, account_id, {day("fetched_at")} - 1 AS day
        FROM {PAGES} JOIN runs USING (batch_no) WHERE daily_refresh AND doc IS NOT NULL),
    stored AS (
        SELECT 0::BIGINT AS run, d.* EXCLUDE (run) FROM (SELECT 1) LEFT JOIN delivered d ON false
        UNION ALL
        (FROM (
            SELECT s.* REPLACE (s.run + 1 AS run)
            FROM stored s
            LEFT JOIN (FROM stored WHERE resource = 'cycles') c ON c.record_key = s.record_key
            ANTI JOIN delivered d ON d.run = s.run + 1 AND d.resource = s.resource AND d.record_key = s.record_key
            ANTI JOIN refreshed f ON f.run = s.run + 1 AND f.resource = s.resource AND f.account_id = s.account_id
                AND f.day = {day("if(s.resource = 'recoveries', c.start_time, s.start_time)")}
            UNION ALL
            FROM delivered WHERE run = (SELECT max(run) + 1 FROM stored))
        WHERE run IN (SELECT run FROM runs)))
    FROM stored WHERE resource IS NOT NULL)"""


def _final_refreshed_records(batches: str) -> str:
    return f"(FROM {refreshed_records(batches)} WHERE run = (SELECT count(DISTINCT batch_no) FROM {batches}))"


DAILY_WINDOW_REFRESH = f"""
SELECT resource, record_key, user_id, start_time, score_state, page_id FROM {_final_refreshed_records("api_pages")}"""

RESET_AND_BACKFILL = f"""
SELECT resource, record_key, whole.page_id AS page_before, daily.page_id AS page_daily, whole.page_id AS page_after
FROM {_final_refreshed_records("api_pages")} whole
FULL JOIN {_final_refreshed_records("(FROM api_pages WHERE daily_refresh)")} daily USING (resource, record_key)"""

PAGED_WINDOW_FETCH = f"""
WITH RECURSIVE answers AS MATERIALIZED (
    SELECT fetch_id, page_token, page_id, coalesce(json_array_length(doc, '$.records'), 0) AS records,
        coalesce(nullif(doc->>'next_token', ''), nullif(doc->>'nextToken', '')) AS cursor
    FROM {PAGES} WHERE doc IS NOT NULL AND resource IN {COLLECTIONS}
    QUALIFY row_number() OVER (PARTITION BY fetch_id, page_token ORDER BY batch_no, page_id) = 1),
walk AS (
    SELECT fetch_id, 1::BIGINT AS pages, records::BIGINT AS records, page_id, cursor, []::VARCHAR[] AS sent
    FROM answers WHERE page_token IS NULL
    UNION ALL
    SELECT w.fetch_id, pages + 1, w.records + a.records::BIGINT, a.page_id, a.cursor, list_append(sent, w.cursor)
    FROM walk w JOIN answers a ON a.fetch_id = w.fetch_id AND a.page_token = w.cursor
    WHERE NOT list_contains(sent, w.cursor))
SELECT fetch_id, coalesce(pages, 0) AS pages, coalesce(records, 0) AS records, page_id AS last_page_id,
    CASE WHEN page_id IS NULL THEN 'broken' WHEN cursor IS NULL THEN 'complete'
        WHEN list_contains(sent, cursor) THEN 'loop' ELSE 'broken' END AS outcome
FROM (SELECT DISTINCT fetch_id FROM api_pages WHERE resource IN {COLLECTIONS})
LEFT JOIN (FROM walk QUALIFY pages = max(pages) OVER (PARTITION BY fetch_id)) USING (fetch_id)"""

# Shared CTEs: `fetches` has each fetch's first response and completion flag; `reached` has its records, ordered by `seq`.
_FETCH_CTES = f"""
WITH RECURSIVE asked AS MATERIALIZED (FROM {PAGES} WHERE resource IN {COLLECTIONS} OR resource IN ('profile', 'body')),
answers AS MATERIALIZED (
    SELECT fetch_id, page_id, if(resource IN {COLLECTIONS}, page_token, NULL) AS token, CASE
        WHEN resource IN {COLLECTIONS} THEN coalesce(nullif(doc->>'next_token', ''), nullif(doc->>'nextToken', ''))
        END AS cursor
    FROM asked WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, token ORDER BY batch_no, page_id) = 1),
walk AS (
    SELECT fetch_id, 1 AS page_no, page_id, cursor, []::VARCHAR[] AS sent FROM answers WHERE token IS NULL
    UNION ALL
    SELECT w.fetch_id, page_no + 1, a.page_id, a.cursor, list_append(sent, w.cursor)
    FROM walk w JOIN answers a ON a.fetch_id = w.fetch_id AND a.token = w.cursor
    WHERE NOT list_contains(sent, w.cursor)),
fetches AS MATERIALIZED (
    SELECT fetch_id, batch_no, page_id, account_id, resource, daily_refresh,
        fetch_id IN (SELECT fetch_id FROM walk WHERE cursor IS NULL) AS complete
    FROM asked QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY batch_no, page_id) = 1),
reached AS MATERIALIZED (
    SELECT f.batch_no, f.account_id, f.resource, coalesce(record_key, '') AS record_key, start_time, reason,
        [f.page_id, page_no, position] AS seq
    FROM walk w JOIN {PAGE_RECORDS} r ON r.page_id = w.page_id JOIN fetches f USING (fetch_id))"""


def _fetch_report_sql(group_keys: str, stored: str) -> str:
    return f"""(
    SELECT {group_keys}, fetches, failed_fetches, coalesce(fetched, 0) AS records_fetched,
        coalesce(fetched - rejected, 0) AS records_loaded, coalesce(kept, 0) AS rows_stored,
        if(failed_fetches > 0 OR rejected > 0, 'error', 'success') AS status
    FROM (SELECT {group_keys}, count(*) AS fetches, count(*) FILTER (NOT complete) AS failed_fetches
        FROM fetches GROUP BY ALL)
    LEFT JOIN (SELECT {group_keys}, count(*) AS fetched, count(reason) AS rejected FROM reached GROUP BY ALL) USING ({group_keys})
    LEFT JOIN (SELECT {group_keys}, count(*) AS kept FROM {stored} GROUP BY ALL) USING ({group_keys}))"""


WEARABLE_FETCH_INGEST = f"""{_FETCH_CTES}
FROM {_fetch_report_sql("account_id, resource", select_latest_per_key("reached WHERE reason IS NULL", "resource, record_key"))}"""

DAILY_FETCH_REFRESH = f"""{_FETCH_CTES},
runs AS MATERIALIZED (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS run, {day("max(fetched_at)")} - 1 AS day
    FROM api_pages GROUP BY batch_no),
delivered AS MATERIALIZED (
    SELECT run, batch_no, account_id, resource, record_key, start_time
    FROM {select_latest_per_key("reached WHERE reason IS NULL", "batch_no, resource, record_key")} JOIN runs USING (batch_no)),
refreshed AS MATERIALIZED (
    SELECT DISTINCT run, batch_no, account_id, resource, day FROM fetches JOIN runs USING (batch_no)
    WHERE daily_refresh AND complete),
stored AS (
    SELECT 0::BIGINT AS run, d.* EXCLUDE (run) FROM (SELECT 1) LEFT JOIN delivered d ON false
    UNION ALL
    (FROM (
        SELECT s.* REPLACE (s.run + 1 AS run)
        FROM stored s
        LEFT JOIN (FROM stored WHERE resource = 'cycles') c ON c.record_key = s.record_key
        ANTI JOIN delivered d ON d.run = s.run + 1 AND d.resource = s.resource AND d.record_key = s.record_key
        ANTI JOIN refreshed f ON f.run = s.run + 1 AND f.resource = s.resource AND f.account_id = s.account_id
            AND f.day = {day("if(s.resource = 'recoveries', c.start_time, s.start_time)")}
        UNION ALL
        FROM delivered WHERE run = (SELECT max(run) + 1 FROM stored))
    WHERE run IN (SELECT run FROM runs))),
deleted AS (
    SELECT f.batch_no, f.account_id, f.resource, count(*) AS gone
    FROM stored s
    LEFT JOIN (FROM stored WHERE resource = 'cycles') c ON c.record_key = s.record_key AND c.run = s.run
    JOIN refreshed f ON f.run = s.run + 1 AND f.resource = s.resource AND f.account_id = s.account_id
        AND f.day = {day("if(s.resource = 'recoveries', c.start_time, s.start_time)")}
    GROUP BY ALL)
SELECT * EXCLUDE (fetches, failed_fetches, gone), coalesce(gone, 0) AS rows_deleted
FROM {_fetch_report_sql("batch_no, account_id, resource", "stored WHERE run = (SELECT max(run) FROM runs)")}
LEFT JOIN deleted USING (batch_no, account_id, resource)"""
