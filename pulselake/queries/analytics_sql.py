"""DuckDB reference SQL for the queries in `analytics` that have exact results."""

from pulselake.queries.labs_sql import PARSED_OBSERVATIONS
from pulselake.queries.marts_sql import MART_SLEEP_SESSIONS, MART_VITALS, MART_WORKOUTS
from pulselake.queries.shared_sql import (
    CURRENT_CYCLES,
    CURRENT_OBSERVATIONS,
    CURRENT_PATIENTS,
    CURRENT_PROFILES,
    CURRENT_RECOVERIES,
    CURRENT_SLEEPS,
    CURRENT_WORKOUTS,
    PAGE_RECORDS,
    RECOVERY_DELIVERIES,
    day,
    select_unpivoted_vitals,
    select_patient_emails,
    week,
)

_SPORT = "coalesce(nullif(lower(trim(sport_name, ' ')), ''), 'unknown')"


def _snap_to_zero(expr: str) -> str:
    return f"if(abs({expr}) < 1e-9, 0, {expr})"


LATEST_LOG_ROW = """
SELECT account_id, resource, page_id, fetched_at, http_status,
    row_number() OVER (ORDER BY fetched_at DESC, batch_no DESC, page_id DESC) = 1 AS is_newest
FROM api_pages
QUALIFY row_number() OVER (
    PARTITION BY account_id, resource ORDER BY fetched_at DESC, batch_no DESC, page_id DESC) = 1"""

ORPHAN_LINK_AUDIT = f"""
WITH links AS (
    SELECT 'sleep_cycle' AS link, id AS record_key, 'cycle' AS kind, cycle_id::VARCHAR AS target_key, user_id
    FROM {CURRENT_SLEEPS}
    UNION ALL SELECT 'recovery_cycle', cycle_id::VARCHAR, 'cycle', cycle_id::VARCHAR, user_id FROM {CURRENT_RECOVERIES}
    UNION ALL SELECT 'recovery_sleep', cycle_id::VARCHAR, 'sleep', sleep_id, user_id FROM {CURRENT_RECOVERIES}),
targets AS (
    SELECT 'cycle' AS kind, id::VARCHAR AS target_key, user_id AS owner FROM {CURRENT_CYCLES}
    UNION ALL SELECT 'sleep', id, user_id FROM {CURRENT_SLEEPS})
SELECT link, record_key, target_key, user_id, if(targets.kind IS NULL, 'missing', 'other_user') AS problem
FROM links LEFT JOIN targets USING (kind, target_key)
WHERE target_key IS NOT NULL AND (targets.kind IS NULL OR owner <> user_id)"""

PAYLOAD_FIELD_CENSUS = f"""
WITH RECURSIVE members AS (
    SELECT resource, batch_no, NULL::VARCHAR AS path, r AS value FROM {PAGE_RECORDS}
    UNION ALL
    SELECT resource, batch_no, concat_ws('.', path, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
    FROM members WHERE json_type(value) = 'OBJECT')
SELECT resource, path,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE coalesce(kind, 'null') END AS json_type,
    count(*) AS occurrences, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (SELECT *, lower(json_type(value)) AS kind FROM members WHERE path IS NOT NULL) GROUP BY ALL"""

RECOVERY_REVISION_HISTORY = f"""
WITH deliveries AS (
    SELECT DISTINCT cycle_id, batch_no, seq, score_state, score.recovery_score, score.resting_heart_rate,
        score.hrv_rmssd_milli
    FROM {RECOVERY_DELIVERIES}),
flagged AS (
    SELECT *, (score_state, recovery_score, resting_heart_rate, hrv_rmssd_milli) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY cycle_id ORDER BY batch_no, seq) AS changed
    FROM deliveries),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY cycle_id ORDER BY batch_no, seq)::INT AS version_no FROM flagged),
versions AS (
    SELECT cycle_id, version_no, score_state, recovery_score, resting_heart_rate, hrv_rmssd_milli,
        max(seq) FILTER (changed) AS from_seq, count(*) AS deliveries
    FROM numbered GROUP BY ALL)
SELECT *, lead(from_seq) OVER (PARTITION BY cycle_id ORDER BY version_no) AS to_seq FROM versions"""

USER_DAILY_SUMMARY = f"""
WITH slept AS (
    SELECT user_id, {day("end_time")} AS day, count(*) AS sleep_count, sum(duration_minutes)::BIGINT AS sleep_minutes
    FROM ({MART_SLEEP_SESSIONS}) GROUP BY ALL),
trained AS (
    SELECT user_id, {day("start_time")} AS day, count(*) AS workout_count, sum(calories) AS calories
    FROM ({MART_WORKOUTS}) GROUP BY ALL),
measured AS (
    PIVOT (SELECT user_id, {day("measure_time")} AS day, metric, value FROM ({MART_VITALS}))
    ON metric IN ('resting_hr', 'hrv_rmssd', 'spo2_pct', 'skin_temp_celsius', 'recovery_score') USING avg(value))
SELECT * REPLACE (coalesce(sleep_count, 0) AS sleep_count, coalesce(workout_count, 0) AS workout_count)
FROM slept FULL JOIN trained USING (user_id, day) FULL JOIN measured USING (user_id, day)
WHERE user_id IS NOT NULL AND day IS NOT NULL"""

CYCLE_FACTS = f"""
SELECT c.id AS cycle_id, c.user_id, c.start_time, c.score.strain, r.score.recovery_score,
    r.score.hrv_rmssd_milli AS hrv_rmssd, s.id AS main_sleep_id,
    s.score.sleep_efficiency_percentage AS sleep_efficiency,
    (SELECT count(*) FROM {CURRENT_SLEEPS} n WHERE n.nap AND n.cycle_id = c.id) AS nap_count
FROM {CURRENT_CYCLES} c
LEFT JOIN {CURRENT_RECOVERIES} r ON r.cycle_id = c.id
LEFT JOIN (
    FROM {CURRENT_SLEEPS} WHERE nap IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id ORDER BY epoch_us(end_time) - epoch_us(start_time) DESC NULLS LAST, id) = 1
) s ON s.cycle_id = c.id"""

WEAR_STREAKS = f"""
WITH worn AS (
    SELECT user_id, {day("start_time")} AS day, count(*) AS cycles
    FROM {CURRENT_CYCLES} WHERE start_time IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) - 1 AS gap FROM worn),
runs AS (SELECT *, count(nullif(gap, 0)) OVER (PARTITION BY user_id ORDER BY day) AS run FROM gaps)
SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, sum(cycles)::BIGINT AS cycles,
    max(nullif(gap, 0))::INT AS gap_days
FROM runs GROUP BY user_id, run"""

WORKOUT_CYCLE_ASSIGNMENT = f"""
SELECT w.id AS workout_id, w.user_id, w.start_time, c.id AS cycle_id, r.score.recovery_score
FROM {CURRENT_WORKOUTS} w
LEFT JOIN {CURRENT_CYCLES} c
    ON c.user_id = w.user_id AND c.start_time <= w.start_time AND coalesce(c.end_time, 'infinity') > w.start_time
LEFT JOIN {CURRENT_RECOVERIES} r ON r.cycle_id = c.id
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY c.start_time DESC, c.id DESC) = 1"""

WORKOUT_RELATIVE_INTENSITY = f"""
SELECT w.id AS workout_id, w.user_id, b.received_at AS measured_at,
    CASE WHEN b.max_heart_rate > 0 THEN w.score.average_heart_rate / b.max_heart_rate END AS heart_rate_share,
    CASE WHEN b.weight_kilogram > 0 THEN w.score.kilojoule / 4.184 / b.weight_kilogram END AS kcal_per_kg
FROM {CURRENT_WORKOUTS} w LEFT JOIN body_records b ON b.account_id = w.user_id AND b.received_at <= w.start_time
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY b.received_at DESC, b.batch_no DESC, b.seq DESC) = 1"""

WEEKLY_TRAINING_ROLLUP = f"""
SELECT ['week_sport', 'week', 'sport', 'total'][grouping(week_start, sport) + 1] AS level, week_start, sport,
    count(*) AS workouts, count(DISTINCT user_id) AS users,
    sum(coalesce(score.kilojoule, 0) / 4.184) AS calories, sum(coalesce(score.distance_meter, 0) / 1000) AS distance_km,
    sum(coalesce(score.zone_durations.zone_four_milli, 0) + coalesce(score.zone_durations.zone_five_milli, 0)) / 60000
        AS hard_minutes
FROM (SELECT *, {week("start_time")} AS week_start, {_SPORT} AS sport
    FROM {CURRENT_WORKOUTS} WHERE start_time IS NOT NULL)
GROUP BY CUBE (week_start, sport) HAVING count(*) > 0"""

PERSONAL_BESTS = f"""
SELECT user_id, {_SPORT} AS sport,
    row_number() OVER (PARTITION BY user_id, sport ORDER BY score.strain DESC, start_time NULLS LAST, id)::INT AS place,
    id AS workout_id, start_time, score.strain
FROM {CURRENT_WORKOUTS} WHERE user_id IS NOT NULL AND score.strain IS NOT NULL QUALIFY place <= 3"""

FITNESS_FATIGUE = f"""
WITH RECURSIVE loads AS MATERIALIZED (
    SELECT user_id, {day("start_time")} AS day, sum(score.strain) AS strain
    FROM {CURRENT_WORKOUTS} WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL),
levels AS (
    SELECT user_id, min(day) - 1 AS day, max(day) AS last_day, NULL::DOUBLE AS daily_load,
        0::DOUBLE AS fitness, 0::DOUBLE AS fatigue
    FROM loads GROUP BY user_id
    UNION ALL
    SELECT p.user_id, p.day + 1, last_day, coalesce(strain, 0),
        fitness * 41 / 42 + coalesce(strain, 0) / 42, fatigue * 6 / 7 + coalesce(strain, 0) / 7
    FROM levels p LEFT JOIN loads l ON l.user_id = p.user_id AND l.day = p.day + 1 WHERE p.day < last_day)
SELECT * EXCLUDE (last_day), fatigue / nullif(fitness, 0) AS load_ratio FROM levels WHERE daily_load IS NOT NULL"""

WEEKLY_SLEEP_DEBT = f"""
WITH nights AS (
    SELECT user_id, {week("end_time")} AS week_start, unnest(score.sleep_needed), unnest(score.stage_summary)
    FROM {CURRENT_SLEEPS} WHERE nap IS NOT TRUE AND user_id IS NOT NULL AND end_time IS NOT NULL),
balances AS (
    SELECT user_id, week_start,
        total_rem_sleep_time_milli + total_light_sleep_time_milli + total_slow_wave_sleep_time_milli AS asleep,
        baseline_milli + coalesce(need_from_sleep_debt_milli, 0) + coalesce(need_from_recent_strain_milli, 0)
            + coalesce(need_from_recent_nap_milli, 0) AS needed
    FROM nights WHERE asleep + needed IS NOT NULL)
SELECT user_id, week_start, count(*) AS sleeps, count(*) FILTER (asleep < needed) AS short_sleeps,
    sum(asleep)::BIGINT AS asleep_milli, sum(needed)::BIGINT AS needed_milli,
    coalesce(sum(needed - asleep) FILTER (asleep < needed), 0)::BIGINT AS debt_milli
FROM balances GROUP BY ALL"""

SLEEP_EPISODES = f"""
WITH timed AS (
    SELECT id, user_id, start_time, end_time,
        max(end_time) OVER (PARTITION BY user_id ORDER BY start_time, id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
            AS reach
    FROM {CURRENT_SLEEPS} WHERE user_id IS NOT NULL AND end_time > start_time),
numbered AS (
    SELECT *, count(*) FILTER (start_time > reach + INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY start_time, id) AS episode
    FROM timed)
SELECT user_id, min(start_time) AS episode_start, max(end_time) AS episode_end, count(*) AS sleeps,
    sum(greatest(epoch_us(end_time) - epoch_us(greatest(start_time, reach)), 0))::BIGINT AS covered_micros
FROM numbered GROUP BY user_id, episode"""

VITAL_BASELINES = f"""
WITH daily AS (
    SELECT user_id, metric, {day("measured_at")} AS day, {_snap_to_zero("avg(value)")} AS value
    FROM {select_unpivoted_vitals(CURRENT_RECOVERIES)} WHERE user_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT d.*, count(b.value)::INT AS baseline_days,
        CASE WHEN count(b.value) >= 7 THEN {_snap_to_zero("avg(b.value)")} END AS baseline_mean,
        CASE WHEN count(b.value) >= 7 THEN {_snap_to_zero("stddev_samp(b.value)")} END AS baseline_sd
    FROM daily d
    LEFT JOIN daily b ON b.user_id = d.user_id AND b.metric = d.metric AND b.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY ALL)
SELECT *, {_snap_to_zero("(value - baseline_mean) / nullif(baseline_sd, 0)")} AS z_score FROM compared"""

STRAIN_RECOVERY_CORRELATION = f"""
WITH followed AS (
    SELECT user_id, score.strain, start_time,
        lead(id) OVER in_order AS cycle_id, lead(start_time) OVER in_order AS next_start
    FROM {CURRENT_CYCLES} WHERE start_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY start_time, id)),
paired AS (
    SELECT c.user_id, strain, r.score.recovery_score AS recovery
    FROM followed c JOIN {CURRENT_RECOVERIES} r USING (cycle_id)
    WHERE next_start <= start_time + INTERVAL 36 HOURS AND strain + recovery IS NOT NULL),
measured AS (
    SELECT user_id, count(*) AS pairs, avg(strain) AS mean_strain, avg(recovery) AS mean_recovery,
        corr(strain, recovery) AS r, regr_slope(recovery, strain) AS b,
        count(*) >= 3 AND count(DISTINCT strain) > 1 AND count(DISTINCT recovery) > 1 AS defined
    FROM paired GROUP BY user_id)
SELECT * EXCLUDE (r, b, defined), CASE WHEN defined THEN {_snap_to_zero("r")} END AS correlation,
    CASE WHEN defined THEN {_snap_to_zero("b")} END AS slope
FROM measured"""

LAB_RANGE_STATUS = f"""
SELECT code, unit, range_status, count(*) AS results, count(DISTINCT patient_id) AS patients,
    count(*) FILTER ((range_status = 'low' AND flag <> 'L') OR (range_status = 'high' AND flag <> 'H')
        OR (range_status = 'normal' AND flag IN ('H', 'L'))) AS flag_conflicts
FROM (
    SELECT *, coalesce(abnormal_flag, '') AS flag,
        CASE WHEN value_num IS NULL OR (reference_low IS NULL AND reference_high IS NULL) THEN 'unknown'
            WHEN value_num < reference_low THEN 'low' WHEN value_num > reference_high THEN 'high'
            ELSE 'normal' END AS range_status
    FROM {CURRENT_OBSERVATIONS})
GROUP BY ALL"""

LAB_TRENDS = f"""
SELECT id, patient_id, code, unit, effective_datetime AS collected_at, value_num,
    row_number() OVER series::INT AS result_no,
    value_num - lag(value_num) OVER series AS value_change,
    ({day("effective_datetime")} - lag({day("effective_datetime")}) OVER series)::INT AS days_since,
    lead(id) OVER series IS NULL AS is_latest
FROM {CURRENT_OBSERVATIONS}
WHERE patient_id IS NOT NULL AND code IS NOT NULL AND effective_datetime IS NOT NULL AND value_num IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, code, unit ORDER BY effective_datetime, id)"""

LAB_VITALS_CONTEXT = f"""
WITH links AS (
    SELECT id AS patient_id, min(user_id) AS user_id
    FROM {select_patient_emails(CURRENT_PATIENTS)} JOIN {CURRENT_PROFILES} ON lower(trim(email, ' ')) = address GROUP BY id)
SELECT id, patient_id, links.user_id, code, effective_datetime AS collected_at, value_num,
    count(cycle_id) AS recoveries,
    avg(score.resting_heart_rate) AS mean_resting_hr, avg(score.hrv_rmssd_milli) AS mean_hrv,
    avg(score.recovery_score) AS mean_recovery
FROM {CURRENT_OBSERVATIONS} JOIN links USING (patient_id)
LEFT JOIN {CURRENT_RECOVERIES} r ON r.user_id = links.user_id
    AND measured_at >= effective_datetime - INTERVAL 168 HOURS AND measured_at < effective_datetime
WHERE effective_datetime IS NOT NULL GROUP BY ALL"""

REPORT_CODE_MAPPING = f"""
WITH names AS (
    SELECT lower(trim(test_name, ' ')) AS name, count(*) AS report_rows FROM {PARSED_OBSERVATIONS} GROUP BY ALL),
votes AS (
    SELECT lower(trim(code_display, ' ')) AS name, code, count(*) AS support
    FROM {CURRENT_OBSERVATIONS} WHERE code IS NOT NULL GROUP BY ALL)
SELECT name AS test_name, report_rows, first(code ORDER BY support DESC, code) AS code,
    coalesce(max(support), 0) AS supporting_rows, count(code) AS candidate_codes
FROM names LEFT JOIN votes USING (name) GROUP BY name, report_rows"""
