"""Building blocks of the DuckDB statements that restate the queries over the landed tables."""

from pulselake import queries

RUN_TIME = f"TIMESTAMPTZ '{queries.RUN_TIME}'"
EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
COLLECTIONS = "('cycles', 'sleeps', 'recoveries', 'workouts')"
VITAL_FIELDS = "['recovery_score', 'resting_heart_rate', 'hrv_rmssd_milli', 'spo2_percentage', 'skin_temp_celsius']"


def in_window(instant: str) -> str:
    """Whether an instant lies in the default time window."""
    return f"({instant} >= TIMESTAMPTZ '{queries.SINCE}' AND {instant} < TIMESTAMPTZ '{queries.UNTIL}')"


def day(instant: str) -> str:
    """The UTC date of an instant."""
    return f"make_timestamp(epoch_us({instant}))::DATE"


def week(instant: str) -> str:
    """The Monday of an instant's UTC week."""
    return f"date_trunc('week', {day(instant)})::DATE"


def format_timestamp(instant: str) -> str:
    """An instant as mart keys spell it."""
    return f"(make_timestamp(epoch_us({instant}))::VARCHAR || '+00')"


def parse_json_timestamp(text: str) -> str:
    """A JSON time as an instant."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast(({text}) || ' 00:00:00+00' AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)') THEN try_cast({text} AS TIMESTAMPTZ)
    END"""


def json_object(text: str) -> str:
    """The text as JSON if it is one valid object, else null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN ({text})::JSON END END"


def select_latest_per_key(rows: str, key: str) -> str:
    """Each key's last row, as a subquery."""
    return f"(FROM {rows} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_no DESC, seq DESC) = 1)"


def select_first_per_key(rows: str, key: str) -> str:
    """Each key's first row, as a subquery."""
    return f"(FROM {rows} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_no, seq) = 1)"


def select_unpivoted_vitals(recoveries: str) -> str:
    """Recovery rows with one row per non-null `metric`, `value` and `unit`, as a subquery."""
    return f"""(FROM (
        SELECT *, unnest(['recovery_score', 'resting_hr', 'hrv_rmssd', 'spo2_pct', 'skin_temp_celsius']) AS metric,
            unnest([score.recovery_score, score.resting_heart_rate, score.hrv_rmssd_milli,
                    score.spo2_percentage, score.skin_temp_celsius]) AS value,
            unnest(['score', 'bpm', 'ms', 'percent', 'C']) AS unit
        FROM {recoveries}) WHERE value IS NOT NULL)"""


PAGES = f"""(
    SELECT *, CASE WHEN http_status = 200 THEN {json_object("if(body = '', '{}', body)")} END AS doc FROM api_pages)"""

PAGE_RECORDS = f"""(
    WITH listed AS (
        SELECT *, if(resource IN {COLLECTIONS}, json_extract(doc, '$.records[*]'), [doc]) AS items
        FROM {PAGES} WHERE doc IS NOT NULL AND (resource IN {COLLECTIONS} OR resource IN ('profile', 'body'))),
    single AS (
        SELECT page_id, batch_no, fetched_at, account_id, resource,
            unnest(items) AS r, unnest(range(len(items)))::INT AS position
        FROM listed)
    SELECT *, [page_id, position] AS seq, (r->>'user_id')::BIGINT AS user_id,
        CASE WHEN resource IN ('cycles', 'sleeps', 'workouts') THEN {parse_json_timestamp("r->>'start'")} END AS start_time,
        CASE WHEN resource IN {COLLECTIONS} THEN r->>'score_state' END AS score_state,
        lower(CASE resource WHEN 'profile' THEN r->>'user_id' WHEN 'recoveries' THEN r->>'cycle_id'
            WHEN 'body' THEN NULL ELSE r->>'id' END) AS record_key,
        'missing ' || list_filter(
            CASE resource WHEN 'profile' THEN ['user_id', 'email', 'first_name', 'last_name']
                WHEN 'cycles' THEN ['id', 'user_id'] WHEN 'recoveries' THEN ['cycle_id']
                WHEN 'body' THEN [] ELSE ['id'] END,
            lambda name: json_extract_string(r, name) IS NULL)[1] AS reason
    FROM single)"""
LOADABLE_RECORDS = f"(FROM {PAGE_RECORDS} WHERE reason IS NULL)"

PROFILE_DELIVERIES = "(FROM profile_records WHERE (user_id || email || first_name || last_name) IS NOT NULL)"
CYCLE_DELIVERIES = "(FROM cycle_records WHERE id IS NOT NULL AND user_id IS NOT NULL)"
SLEEP_DELIVERIES = (
    "(SELECT * REPLACE (lower(id) AS id) FROM sleep_records WHERE id IS NOT NULL)"
)
WORKOUT_DELIVERIES = (
    "(SELECT * REPLACE (lower(id) AS id) FROM workout_records WHERE id IS NOT NULL)"
)
RECOVERY_DELIVERIES = """(
    SELECT * REPLACE (lower(sleep_id) AS sleep_id), coalesce(created_at, updated_at) AS measured_at
    FROM recovery_records WHERE cycle_id IS NOT NULL)"""
PATIENT_DELIVERIES = f"""(
    SELECT *, doc->>'id' AS id FROM (SELECT *, {json_object("payload")} AS doc FROM patient_feed) WHERE id <> '')"""

READABLE_OBSERVATIONS = f"""(
    SELECT seq, batch_no, received_at, doc, doc->>'id' AS id,
        CASE WHEN starts_with(doc->>'$.subject.reference', 'Patient/')
            THEN substr(doc->>'$.subject.reference', 9) END AS patient_id,
        doc->>'$.code.coding[0].code' AS code,
        doc->>'$.code.coding[0].system' AS code_system,
        doc->>'$.code.coding[0].display' AS code_display,
        coalesce({parse_json_timestamp("doc->>'effectiveDateTime'")}, {parse_json_timestamp("doc->>'issued'")}) AS effective_datetime,
        (doc->>'$.valueQuantity.value')::DOUBLE AS value_num,
        CASE WHEN json_exists(doc, '$.valueString') THEN doc->>'valueString'
            WHEN (doc->>'valueCodeableConcept') IS NOT NULL THEN coalesce(doc->>'$.valueCodeableConcept.text', '')
        END AS other_value,
        CASE WHEN (doc->>'valueQuantity') IS NULL THEN other_value END AS value_text,
        doc->>'$.valueQuantity.unit' AS unit,
        (doc->>'$.referenceRange[0].low.value')::DOUBLE AS reference_low,
        (doc->>'$.referenceRange[0].high.value')::DOUBLE AS reference_high,
        doc->>'$.interpretation.coding[0].code' AS abnormal_flag
    FROM (SELECT *, {json_object("payload")} AS doc FROM observation_feed) WHERE doc IS NOT NULL)"""
OBSERVATION_DELIVERIES = f"(FROM {READABLE_OBSERVATIONS} WHERE id <> '')"

CURRENT_PROFILES = select_latest_per_key(PROFILE_DELIVERIES, "user_id")
CURRENT_CYCLES = select_latest_per_key(CYCLE_DELIVERIES, "id")
CURRENT_SLEEPS = select_latest_per_key(SLEEP_DELIVERIES, "id")
CURRENT_WORKOUTS = select_latest_per_key(WORKOUT_DELIVERIES, "id")
CURRENT_RECOVERIES = select_latest_per_key(RECOVERY_DELIVERIES, "cycle_id")
CURRENT_PATIENTS = select_latest_per_key(PATIENT_DELIVERIES, "id")
CURRENT_OBSERVATIONS = select_latest_per_key(OBSERVATION_DELIVERIES, "id")


def select_patient_emails(patients: str) -> str:
    """(id, address) for each non-empty email address of the patient rows, as a subquery."""
    return f"""(
        SELECT id, lower(trim(contact->>'value', ' ')) AS address
        FROM (SELECT id, unnest(json_extract(doc, '$.telecom[*]')) AS contact FROM {patients})
        WHERE (contact->>'system') = 'email' AND address <> '')"""
