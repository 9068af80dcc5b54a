"""DuckDB reference SQL for the queries in `canonical`."""

from pulselake.queries.marts_sql import (
    MART_SLEEP_SESSIONS,
    SLEEP_SESSION_COLUMNS,
    STAGED_WORKOUT_MEASURES,
)
from pulselake.queries.shared_sql import (
    LOADABLE_RECORDS,
    PATIENT_DELIVERIES,
    READABLE_OBSERVATIONS,
    RECOVERY_DELIVERIES,
    SLEEP_DELIVERIES,
    VITAL_FIELDS,
    WORKOUT_DELIVERIES,
    select_first_per_key,
    select_unpivoted_vitals,
    select_latest_per_key,
    select_patient_emails,
)

_WEARABLE_USER_COLUMNS = (
    "'wearable' AS source_system, user_id::VARCHAR AS source_user_id"
)
_LAB_USER_COLUMNS = "'lab' AS source_system, patient_id AS source_user_id"
_SOURCE_USER_KEY = "source_system, source_user_id"
_RECORD_TABLES = (
    "profile_records",
    "sleep_records",
    "workout_records",
    "recovery_records",
)
_LAB_USER_REFERENCES = f"SELECT {_LAB_USER_COLUMNS}, batch_no, received_at FROM {READABLE_OBSERVATIONS} WHERE patient_id IS NOT NULL"


def select_wearable_user_references(*tables: str) -> str:
    """Return SQL that selects a user reference from every row of `tables` with a non-null `user_id`."""
    return " UNION ALL ".join(
        f"SELECT {_WEARABLE_USER_COLUMNS}, batch_no, received_at FROM {table} WHERE user_id IS NOT NULL"
        for table in tables
    )


def select_identities(references_sql: str) -> str:
    """Return a subquery of known and referenced users, assigning new internal ids in first-seen order."""
    return f"""(
    SELECT {_SOURCE_USER_KEY}, known.internal_user_id IS NULL AS is_new, batch_no AS first_batch,
        coalesce(known.internal_user_id, (SELECT coalesce(max(internal_user_id), 0) FROM known_identities)
            + row_number() OVER (PARTITION BY is_new ORDER BY batch_no, received_at, {_SOURCE_USER_KEY})) AS internal_user_id
    FROM known_identities known
    FULL JOIN (FROM ({references_sql}) QUALIFY row_number() OVER (PARTITION BY {_SOURCE_USER_KEY} ORDER BY batch_no, received_at) = 1)
        USING ({_SOURCE_USER_KEY}))"""


def _with_internal_user_id(facts_sql: str, references_sql: str) -> str:
    return f"SELECT facts.*, internal_user_id FROM ({facts_sql}) facts JOIN {select_identities(references_sql)} USING ({_SOURCE_USER_KEY})"


IDENTITY_RESOLVE = "SELECT * FROM " + select_identities(
    f"{select_wearable_user_references(*_RECORD_TABLES)} UNION ALL {_LAB_USER_REFERENCES}"
)

LATEST_ATTRIBUTES = """(
    SELECT user_id::VARCHAR AS source_user_id,
        arg_max(COLUMNS('^(email|first_name|last_name)$'), [batch_no, seq])
    FROM profile_records WHERE user_id IS NOT NULL GROUP BY user_id)"""
MERGED_ATTRIBUTES = """coalesce(p.email, known.email) AS email, coalesce(p.first_name, known.first_name) AS first_name,
    coalesce(p.last_name, known.last_name) AS last_name"""

IDENTITY_ATTRIBUTE_MERGE = f"""
SELECT source_user_id, {MERGED_ATTRIBUTES},
    if(internal_user_id IS NULL, earliest, first_seen) AS first_seen, coalesce(latest, last_seen) AS last_seen
FROM (FROM known_identities WHERE source_system = 'wearable') known
FULL JOIN (
    SELECT source_user_id, min(received_at) AS earliest, max(received_at) AS latest
    FROM ({select_wearable_user_references(*_RECORD_TABLES)}) GROUP BY source_user_id) USING (source_user_id)
LEFT JOIN {LATEST_ATTRIBUTES} p USING (source_user_id)"""

_REQUIRED_FIELDS_PREDICATE = "user_id IS NOT NULL AND start_time IS NOT NULL"
_FIRST_SLEEPS = select_first_per_key(
    f"{SLEEP_DELIVERIES} WHERE {_REQUIRED_FIELDS_PREDICATE}", "id"
)

_SLEEP_FACTS = f"""
SELECT id AS raw_source_id, {_WEARABLE_USER_COLUMNS}, start_time, end_time,
    trunc((epoch_us(end_time) - epoch_us(start_time)) / 6e7)::INT AS duration_minutes,
    score.sleep_efficiency_percentage AS efficiency_pct, score.respiratory_rate,
    round_even(score.stage_summary.total_rem_sleep_time_milli / 60000, 0)::INT AS rem_minutes,
    round_even(score.stage_summary.total_slow_wave_sleep_time_milli / 60000, 0)::INT AS deep_minutes,
    round_even(score.stage_summary.total_light_sleep_time_milli / 60000, 0)::INT AS light_minutes,
    round_even(score.stage_summary.total_awake_time_milli / 60000, 0)::INT AS awake_minutes
FROM {_FIRST_SLEEPS}"""

_WORKOUT_FACTS = f"""
SELECT id AS raw_source_id, {_WEARABLE_USER_COLUMNS}, {STAGED_WORKOUT_MEASURES}
FROM {select_first_per_key(f"{WORKOUT_DELIVERIES} WHERE {_REQUIRED_FIELDS_PREDICATE}", "id")}"""

VITAL_CANDIDATES = f"""(
    SELECT 'sleeps' AS resource, batch_no, seq, id AS raw_source_id, 'respiratory_rate' AS type, {_WEARABLE_USER_COLUMNS},
        start_time AS recorded_at, score.respiratory_rate AS value_num, 'breaths/min' AS unit
    FROM {SLEEP_DELIVERIES} WHERE {_REQUIRED_FIELDS_PREDICATE} AND score.respiratory_rate <> 0
    UNION ALL
    SELECT 'recoveries', batch_no, seq, cycle_id::VARCHAR, metric, {_WEARABLE_USER_COLUMNS},
        coalesce(measured_at, received_at), value, unit
    FROM {select_unpivoted_vitals(RECOVERY_DELIVERIES)} WHERE user_id IS NOT NULL)"""
_VITAL_FACTS = f"SELECT * EXCLUDE (resource, batch_no, seq) FROM {select_first_per_key(VITAL_CANDIDATES, 'raw_source_id, type')}"

_LAB_FACTS = f"""
SELECT seq, id AS raw_source_id, {_LAB_USER_COLUMNS}, code AS loinc_code,
    CASE WHEN json_exists(doc, '$.code.coding[0]')
        THEN coalesce(nullif(code_display, ''), doc->>'$.code.text') END AS test_name,
    effective_datetime AS collected_at, value_num,
    CASE WHEN coalesce(len(json_keys(doc, '$.valueQuantity')), 0) = 0 THEN other_value END AS value_text,
    unit, reference_low, reference_high, abnormal_flag
FROM {select_first_per_key(f"{READABLE_OBSERVATIONS} WHERE patient_id IS NOT NULL", "id, if(id IS NULL, seq, 0)")}"""

CANONICAL_SLEEP_SESSIONS = _with_internal_user_id(
    _SLEEP_FACTS, select_wearable_user_references("sleep_records")
)
CANONICAL_WORKOUTS = _with_internal_user_id(
    _WORKOUT_FACTS, select_wearable_user_references("workout_records")
)
CANONICAL_VITALS = _with_internal_user_id(
    _VITAL_FACTS, select_wearable_user_references("sleep_records", "recovery_records")
)
CANONICAL_LAB_RESULTS = _with_internal_user_id(_LAB_FACTS, _LAB_USER_REFERENCES)

CHECK_FOREIGN_KEYS = f"""
SELECT table_name, {_SOURCE_USER_KEY}, count(*) AS orphan_rows
FROM (
    SELECT 'sleep_sessions' AS table_name, {_SOURCE_USER_KEY} FROM ({_SLEEP_FACTS})
    UNION ALL SELECT 'workouts', {_SOURCE_USER_KEY} FROM ({_WORKOUT_FACTS})
    UNION ALL SELECT 'biometrics_vitals', {_SOURCE_USER_KEY} FROM ({_VITAL_FACTS})
    UNION ALL SELECT 'lab_results', {_SOURCE_USER_KEY} FROM ({_LAB_FACTS}))
ANTI JOIN known_identities USING ({_SOURCE_USER_KEY})
GROUP BY ALL"""

CANONICAL_DISPATCH = f"""
WITH records AS MATERIALIZED (
    SELECT *, fetched_at AS received_at FROM {LOADABLE_RECORDS} WHERE resource NOT IN ('cycles', 'body')),
offers AS (
    SELECT *, (r->>('$.score.' || member))::DOUBLE AS value
    FROM (
        SELECT *, unnest(if(resource = 'sleeps', ['respiratory_rate'], {VITAL_FIELDS})) AS member
        FROM records WHERE user_id IS NOT NULL)
    WHERE (resource = 'recoveries' AND value IS NOT NULL) OR (resource = 'sleeps' AND value <> 0 AND {_REQUIRED_FIELDS_PREDICATE})),
facts AS (
    SELECT resource AS kind, {_WEARABLE_USER_COLUMNS}
    FROM {select_first_per_key(f"records WHERE {_REQUIRED_FIELDS_PREDICATE}", "resource, record_key")}
    UNION ALL SELECT 'vitals', {_WEARABLE_USER_COLUMNS} FROM {select_first_per_key("offers", "record_key, member")}
    UNION ALL SELECT 'labs', {_SOURCE_USER_KEY} FROM ({_LAB_FACTS})),
profiles AS (
    SELECT {_WEARABLE_USER_COLUMNS}, r->>'email' AS email
    FROM {select_latest_per_key("records WHERE resource = 'profile'", "user_id")})
SELECT {_SOURCE_USER_KEY}, users.internal_user_id, coalesce(profiles.email, known.email) AS email,
    count(*) FILTER (kind = 'sleeps') AS sleep_rows, count(*) FILTER (kind = 'workouts') AS workout_rows,
    count(*) FILTER (kind = 'vitals') AS vital_rows, count(*) FILTER (kind = 'labs') AS lab_rows
FROM {select_identities(f"{select_wearable_user_references('records')} UNION ALL {_LAB_USER_REFERENCES}")} users
LEFT JOIN known_identities known USING ({_SOURCE_USER_KEY}) LEFT JOIN profiles USING ({_SOURCE_USER_KEY}) LEFT JOIN facts USING ({_SOURCE_USER_KEY})
GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
WITH mart AS ({MART_SLEEP_SESSIONS}),
canon AS (
    SELECT raw_source_id AS sleep_id, source_user_id::BIGINT AS user_id, * EXCLUDE (raw_source_id, {_SOURCE_USER_KEY})
    FROM ({_SLEEP_FACTS})),
unrevised AS (FROM mart INTERSECT SELECT {SLEEP_SESSION_COLUMNS} FROM {_FIRST_SLEEPS})
SELECT sleep_id,
    CASE WHEN c.sleep_id IS NULL THEN 'mart_only'
        WHEN sleep_id IN (SELECT sleep_id FROM unrevised) THEN 'rounding' ELSE 'revised' END AS cause,
    m.duration_minutes AS mart_duration, c.duration_minutes AS canonical_duration,
    m.rem_minutes AS mart_rem, c.rem_minutes AS canonical_rem
FROM (FROM mart EXCEPT FROM canon) m LEFT JOIN canon c USING (sleep_id)"""

PERSON_LINKAGE = f"""
WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, source_system || ':' || source_user_id AS member
    FROM (SELECT {_WEARABLE_USER_COLUMNS} FROM profile_records WHERE user_id IS NOT NULL
        UNION SELECT 'lab', id FROM {PATIENT_DELIVERIES})),
addresses AS MATERIALIZED (
    SELECT 'wearable:' || user_id AS member, lower(trim(email, ' ')) AS address
    FROM profile_records WHERE user_id IS NOT NULL AND address <> ''
    UNION SELECT 'lab:' || id, address FROM {select_patient_emails(PATIENT_DELIVERIES)}),
reach AS (
    SELECT member, member AS other FROM members
    UNION
    SELECT reach.member, b.member FROM reach JOIN addresses a ON a.member = other JOIN addresses b USING (address))
SELECT {_SOURCE_USER_KEY}, min(other) AS person_key, count(*) AS group_size FROM members JOIN reach USING (member) GROUP BY ALL"""
