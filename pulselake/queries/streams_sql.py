"""DuckDB statements for the final output of the streaming jobs in `streams`."""

from pulselake.queries.canonical_sql import (
    LATEST_ATTRIBUTES,
    MERGED_ATTRIBUTES,
    select_identities,
    select_wearable_user_references,
)
from pulselake.queries.labs_sql import DOCUMENTS_WITH_COUNTS
from pulselake.queries.marts_sql import vital_columns
from pulselake.queries.shared_sql import (
    CURRENT_RECOVERIES,
    CURRENT_WORKOUTS,
    OBSERVATION_DELIVERIES,
    PAGES,
    SLEEP_DELIVERIES,
    day,
    select_first_per_key,
    select_unpivoted_vitals,
)
from pulselake.queries.wearable_sql import STORED_RECORDS

STREAM_RAW_UPSERT = f"""
SELECT resource, record_key, user_id, score_state,
    (r->>(CASE resource WHEN 'sleeps' THEN '$.score.sleep_performance_percentage'
        WHEN 'recoveries' THEN '$.score.recovery_score' WHEN 'profile' THEN NULL ELSE '$.score.strain' END))::DOUBLE
        AS main_score,
    page_id
FROM {STORED_RECORDS} WHERE resource <> 'body'"""

STREAM_NEW_DOCUMENTS = f"""
SELECT sha256, batch_no AS first_batch, pages IS NOT NULL AS parsed, observations FROM {DOCUMENTS_WITH_COUNTS}"""

STREAM_IDENTITY_REGISTRY = f"""
SELECT source_user_id, users.internal_user_id, is_new, {MERGED_ATTRIBUTES}
FROM {select_identities(select_wearable_user_references("profile_records"))} users
LEFT JOIN known_identities known USING (source_system, source_user_id)
LEFT JOIN {LATEST_ATTRIBUTES} p USING (source_user_id)
WHERE source_system = 'wearable'"""

STREAM_VITALS_MART = f"""
SELECT * EXCLUDE (source)
FROM (SELECT cycle_id, {vital_columns("received_at")} FROM {select_unpivoted_vitals(CURRENT_RECOVERIES)})"""

STREAM_DAILY_WORKOUT_TOTALS = f"""
SELECT user_id, {day("start_time")} AS day, count(*) AS workouts, sum(score.kilojoule / 4.184) AS calories,
    max(score.strain) AS max_strain
FROM {CURRENT_WORKOUTS} WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL"""

_ABNORMAL_CONDITION = "patient_id IS NOT NULL AND (value_num < reference_low OR value_num > reference_high)"

STREAM_ABNORMAL_LAB_ALERTS = f"""
SELECT id, patient_id, code, value_num, if(value_num < reference_low, 'low', 'high') AS direction, seq,
    received_at AS alerted_at
FROM {select_first_per_key(f"{OBSERVATION_DELIVERIES} WHERE {_ABNORMAL_CONDITION}", "id")}"""

STREAM_FETCH_HEALTH = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start, resource, count(*) AS responses,
    count(*) FILTER (http_status = 429) AS rate_limited, count(*) FILTER (http_status = 401) AS unauthorised,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (http_status = 200 AND doc IS NULL) AS broken_pages
FROM {PAGES} GROUP BY ALL"""

STREAM_SLEEP_RECOVERY_PAIRS = f"""
SELECT DISTINCT s.seq AS sleep_seq, r.seq AS recovery_seq, s.id AS sleep_id, r.user_id, r.score.recovery_score,
    s.score.sleep_performance_percentage AS sleep_performance, greatest(s.received_at, r.received_at) AS paired_at
FROM {SLEEP_DELIVERIES} s JOIN recovery_records r ON lower(r.sleep_id) = s.id
WHERE s.score IS NOT NULL AND r.score IS NOT NULL AND abs(epoch_us(s.received_at) - epoch_us(r.received_at)) <= 864e8"""
