"""Edge case tests for the analytics and audit queries, with hand-computed expected results."""

import hashlib
from datetime import date, timedelta
from itertools import count

import pytest

from pulselake.queries import analytics, canonical, marts, steps
from pulselake.sources.landing import SCHEMAS
from tests.builders import (
    at,
    make_delivery,
    lab_file,
    write_landing_file,
    page,
    payload,
    values,
)

# 1 September 2025 is a Monday.
MONDAY = at("2025-09-01")
MICROSECOND, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given rows, listed in arrival order. All other tables are empty."""

    def run_query(query, **tables: list[dict]):
        for name in SCHEMAS:
            rows = tables.get(name, [])
            landing_rows = (
                [make_delivery(seq, **row) for seq, row in enumerate(rows, 1)]
                if "records" in name
                else rows
            )
            write_landing_file(tmp_path, name, name, landing_rows)
        return query(spark, str(tmp_path))

    return run_query


def september(day: int) -> date:
    return date(2025, 9, day)


def observations(*results: dict) -> list[dict]:
    defaults = {
        "subject": {"reference": "Patient/p"},
        "code": {"coding": [{"code": "c"}]},
    }
    return [
        payload(seq, {"id": f"o{seq}", **defaults, **result})
        for seq, result in enumerate(results)
    ]


def test_daily_summary_groups_sleeps_by_end_date_and_workouts_by_start_date(run):
    overnight_fields = {"user_id": 1, "start_time": MONDAY - HOUR, "end_time": MONDAY}
    result_df = run(
        analytics.user_daily_summary,
        sleep_records=[
            {"id": "a", **overnight_fields},
            {"id": "b", "nap": True, "user_id": 1, "end_time": MONDAY},
        ],
        workout_records=[
            {"id": "w", **overnight_fields, "score": {"kilojoule": 8.368}}
        ],
        recovery_records=[
            {
                "cycle_id": hr,
                "user_id": 1,
                "created_at": MONDAY,
                "score": {"resting_heart_rate": float(hr)},
            }
            for hr in (50, 53)
        ],
    )
    assert values(
        result_df,
        "day",
        "sleep_count",
        "sleep_minutes",
        "workout_count",
        "calories",
        "resting_hr",
    ) == [
        (date(2025, 8, 31), 0, None, 1, 2, None),
        (september(1), 2, 60, 0, None, 51.5),
    ]


def test_main_sleep_is_longest_non_nap_with_ties_broken_by_lowest_id(run):
    cases = [("C", 8, None), ("b", 8, False), ("a", None, False), ("d", 9, True)]
    sleeps = [
        {
            "id": sleep_id,
            "cycle_id": 1,
            "nap": nap,
            "start_time": MONDAY,
            "end_time": hours and MONDAY + hours * HOUR,
        }
        for sleep_id, hours, nap in cases
    ]
    cycles = [{"id": 1, "user_id": 1}, {"id": 2, "user_id": 1}]
    recoveries = [
        {"cycle_id": 2, "user_id": 9, "score": {"recovery_score": 70.0}},
        {"cycle_id": 3},
    ]
    result_df = run(
        analytics.cycle_facts,
        cycle_records=cycles,
        sleep_records=sleeps,
        recovery_records=recoveries,
    )
    expected = [(1, "b", 1, None), (2, None, 0, 70)]
    assert (
        values(result_df, "cycle_id", "main_sleep_id", "nap_count", "recovery_score")
        == expected
    )


def test_one_day_gap_ends_wear_streak(run):
    starts = [
        MONDAY,
        MONDAY + HOUR,
        MONDAY + 2 * DAY - MICROSECOND,
        MONDAY + 3 * DAY,
        None,
    ]
    cycles = [
        {"id": cycle_id, "user_id": 1, "start_time": start}
        for cycle_id, start in enumerate(starts)
    ]
    assert values(run(analytics.wear_streaks, cycle_records=cycles)) == [
        (1, september(1), september(2), 2, 3, None),
        (1, september(4), september(4), 1, 1, 1),
    ]


def test_weeks_start_on_monday_and_subtotals_count_distinct_users(run):
    zones = {
        "zone_three_milli": 1,
        "zone_four_milli": 60_000,
        "zone_five_milli": 30_000,
    }
    workouts = [
        {
            "id": "a",
            "user_id": 1,
            "sport_name": " Run",
            "start_time": MONDAY,
            "score": {"zone_durations": zones},
        },
        {
            "id": "b",
            "user_id": 1,
            "sport_name": "run",
            "start_time": MONDAY - MICROSECOND,
        },
        {
            "id": "c",
            "sport_name": " ",
            "start_time": MONDAY + 6 * DAY,
            "score": {"distance_meter": 2500.0},
        },
    ]
    result_df = run(analytics.weekly_training_rollup, workout_records=workouts)
    assert values(
        result_df,
        "level",
        "day(week_start)",
        "sport",
        "workouts",
        "users",
        "distance_km",
        "hard_minutes",
    ) == [
        ("sport", None, "run", 2, 1, 0, 1.5),
        ("sport", None, "unknown", 1, 0, 2.5, 0),
        ("total", None, None, 3, 1, 2.5, 1.5),
        ("week", 1, None, 2, 1, 2.5, 1.5),
        ("week", 25, None, 1, 1, 0, 0),
        ("week_sport", 1, "run", 1, 1, 0, 1.5),
        ("week_sport", 1, "unknown", 1, 0, 2.5, 0),
        ("week_sport", 25, "run", 1, 1, 0, 0),
    ]


def test_personal_bests_ignore_superseded_scores_and_break_ties_by_time(run):
    cases = [
        ("a", 20.0, MONDAY),
        ("A", 1.0, MONDAY),
        ("b", 9.0, None),
        ("d", 9.0, MONDAY),
        ("c", 9.0, MONDAY),
    ]
    workouts = [
        {"id": key, "user_id": 1, "start_time": start, "score": {"strain": strain}}
        for key, strain, start in cases
    ]
    result_df = run(analytics.personal_bests, workout_records=workouts)
    assert values(result_df, "place", "workout_id") == [(1, "c"), (2, "d"), (3, "b")]


def test_fitness_and_fatigue_decay_over_rest_days(run):
    cases = [
        ("a", MONDAY, 21.0),
        ("b", MONDAY + HOUR, 21.0),
        ("c", MONDAY + 2 * DAY, None),
    ]
    workouts = [
        {"id": key, "user_id": 1, "start_time": start, "score": {"strain": strain}}
        for key, start, strain in cases
    ]
    result_df = run(analytics.fitness_fatigue, workout_records=workouts)
    expected = [(1, 42, 1, 6), (2, 0, 41 / 42, 36 / 7), (3, 0, 1681 / 1764, 216 / 49)]
    assert values(result_df, "day(day)", "daily_load", "fitness", "fatigue") == [
        pytest.approx(row) for row in expected
    ]


def test_surplus_sleep_does_not_offset_debt_and_meeting_need_is_not_short(run):
    def make_sleep(sleep_id: str, light_millis: int, **fields) -> dict:
        millis_by_stage = {"rem": 1, "slow_wave": 2, "light": light_millis}
        stages = {
            f"total_{stage}_sleep_time_milli": millis
            for stage, millis in millis_by_stage.items()
        }
        score = {
            "stage_summary": stages,
            "sleep_needed": {"baseline_milli": 12, "need_from_recent_nap_milli": -2},
        }
        return {
            "id": sleep_id,
            "user_id": 1,
            "end_time": MONDAY,
            "score": score,
            **fields,
        }

    sleeps = [
        make_sleep("short", 6),
        make_sleep("enough", 7),
        make_sleep("long", 50),
        make_sleep("nap", 0, nap=True),
    ]
    assert values(run(analytics.weekly_sleep_debt, sleep_records=sleeps)) == [
        (1, september(1), 3, 1, 72, 30, 1)
    ]


def test_sleeps_exactly_30_minutes_apart_merge_into_one_episode(run):
    intervals = [
        (0 * HOUR, 5 * HOUR),
        (HOUR, 2 * HOUR),
        (5.5 * HOUR, 6 * HOUR),
        (6.5 * HOUR + MICROSECOND, 7 * HOUR),
    ]
    sleeps = [
        {
            "id": str(start),
            "user_id": 1,
            "start_time": MONDAY + start,
            "end_time": MONDAY + end,
        }
        for start, end in intervals
    ]
    episodes = values(
        run(analytics.sleep_episodes, sleep_records=sleeps),
        "episode_end",
        "sleeps",
        "covered_micros",
    )
    assert episodes == [
        (MONDAY + 6 * HOUR, 3, 19_800_000_000),
        (MONDAY + 7 * HOUR, 1, 1_799_999_999),
    ]


def test_baseline_requires_data_on_7_of_previous_28_days(run):
    hr_by_day = {
        0: 49.0,
        1: 49.0,
        2: 49.0,
        3: 51.0,
        4: 51.0,
        5: 51.0,
        6: 50.0,
        28: 53.0,
        30: 60.0,
    }
    recoveries = [
        {
            "cycle_id": day,
            "user_id": 1,
            "created_at": MONDAY + day * DAY,
            "score": {"resting_heart_rate": hr},
        }
        for day, hr in hr_by_day.items()
    ]
    result_df = run(analytics.vital_baselines, recovery_records=recoveries)
    day_6_stats, day_28_stats, day_30_stats = (
        row[1:] for row in values(result_df, "day", *result_df.columns[-4:])[-3:]
    )
    assert day_6_stats == day_30_stats == (6, None, None, None)
    assert day_28_stats == pytest.approx((7, 50, 1, 3))


def test_strain_recovery_correlation_pairs_cycles_exactly_36_hours_apart(run):
    starts = [MONDAY + i * 36 * HOUR for i in range(4)] + [
        MONDAY + 144 * HOUR + MICROSECOND
    ]
    cycles = [
        {"id": i, "user_id": 1, "start_time": ts, "score": {"strain": i + 1.0}}
        for i, ts in enumerate(starts)
    ]
    recoveries = [
        {"cycle_id": i, "score": {"recovery_score": score}}
        for i, score in enumerate([1.0, 90, 80, 70, 1])
    ]
    result_df = run(
        analytics.strain_recovery_correlation,
        cycle_records=cycles,
        recovery_records=recoveries,
    )
    assert values(result_df) == [pytest.approx((1, 3, 2, 80, -1, -10))]


def test_reference_range_is_inclusive_and_missing_flag_counts_as_conflict(run):
    def make_result(value: float | None, flag: str | None) -> dict:
        reference_range = [{"low": {"value": 1}, "high": {"value": 5}}]
        interpretation = {"coding": [{"code": flag}]}
        return {
            "valueQuantity": {"value": value},
            "referenceRange": reference_range,
            "interpretation": interpretation,
        }

    cases = [(1, None), (5, "H"), (0.9, "L"), (5.1, None), (None, "H")]
    result_df = run(
        analytics.lab_range_status,
        observation_feed=observations(*[make_result(*case) for case in cases]),
    )
    expected = [("high", 1, 1), ("low", 1, 0), ("normal", 2, 1), ("unknown", 1, 0)]
    assert values(result_df, "range_status", "results", "flag_conflicts") == expected


def test_lab_trends_order_by_time_then_id_and_count_calendar_days(run):
    cases = [
        ("2025-09-02", 7, None),
        ("2025-09-02", 4, None),
        ("2025-09-01T23:59:00Z", 5, None),
    ]
    cases += [("2025-09-03", 1, "g"), ("2025-09-02T00:00:01Z", 4, None)]
    lab_results = [
        {"effectiveDateTime": ts, "valueQuantity": {"value": x, "unit": unit}}
        for ts, x, unit in cases
    ]
    result_df = run(analytics.lab_trends, observation_feed=observations(*lab_results))
    assert values(
        result_df, "id", "result_no", "value_change", "days_since", "is_latest"
    ) == [
        ("o0", 2, 2, 1, False),
        ("o1", 3, -3, 0, False),
        ("o2", 1, None, None, False),
        ("o3", 1, None, None, True),
        ("o4", 4, 0, 0, True),
    ]


def test_lab_test_name_maps_to_most_frequent_code_with_ties_broken_by_lowest_code(run):
    lab_results = [
        {"code": {"coding": [{"code": code, "display": " Glucose"}]}}
        for code in ("b", "b", "a", "a", "0")
    ]
    files = [lab_file(1, "GLUCOSE  1  0-2\nglucose  2  0-2\nTest  Result  Range")]
    result_df = run(
        analytics.report_code_mapping,
        lab_files=files,
        observation_feed=observations(*lab_results),
    )
    assert values(result_df) == [("glucose", 2, "a", 2, 3), ("test", 1, None, 0, 0)]


def test_latest_log_row_orders_by_time_then_batch_then_page(run):
    pages = [
        page(page_id, "journal", None, batch, fetched_at=MONDAY)
        for page_id, batch in ((9, 1), (2, 2), (3, 2))
    ]
    pages += [
        page(8, "journal", None, 3, fetched_at=MONDAY - HOUR),
        page(1, "body", None, 2, fetched_at=MONDAY),
    ]
    assert values(
        run(analytics.latest_log_row, api_pages=pages), "page_id", "is_newest"
    ) == [(1, False), (3, True)]


def test_orphan_link_audit_flags_missing_targets_and_user_mismatches(run):
    result_df = run(
        analytics.orphan_link_audit,
        cycle_records=[{"id": 1, "user_id": 1}],
        sleep_records=[
            {"id": "A", "cycle_id": 1, "user_id": 2},
            {"id": "b", "cycle_id": 1},
            {"id": "c"},
        ],
        recovery_records=[
            {"cycle_id": 1, "sleep_id": "B", "user_id": 1},
            {"cycle_id": 2, "sleep_id": "Z"},
        ],
    )
    assert values(result_df) == [
        ("recovery_cycle", "2", "2", None, "missing"),
        ("recovery_sleep", "2", "z", None, "missing"),
        ("sleep_cycle", "a", "1", 2, "other_user"),
    ]


def test_field_census_counts_explicit_nulls_and_does_not_traverse_arrays(run):
    pages = [
        page(1, "cycles", [{"score": None, "x": [{"y": 1}]}, {}]),
        page(3, "cycles", [{"score": None}], 2),
    ]
    pages += [
        page(2, "cycles", [{"score": {"a": "1"}}] * 2, 3),
        page(4, "cycles", [{"lost": 1}], http_status=500),
    ]
    assert values(
        run(analytics.payload_field_census, api_pages=pages).drop("resource")
    ) == [
        ("score", "null", 2, 1, 2),
        ("score", "object", 2, 3, 3),
        ("score.a", "string", 2, 3, 3),
        ("x", "array", 1, 1, 1),
    ]


def test_reverting_to_previous_values_creates_new_version(run):
    scores = [
        None,
        {},
        {"recovery_score": 50.0},
        {"recovery_score": 50.0, "spo2_percentage": 97.0},
        None,
    ]
    result_df = run(
        analytics.recovery_revision_history,
        recovery_records=[{"cycle_id": 1, "score": s} for s in scores],
    )
    expected = [(1, None, 1, 3, 2), (2, 50, 3, 5, 2), (3, None, 5, None, 1)]
    assert (
        values(
            result_df,
            "version_no",
            "recovery_score",
            "from_seq",
            "to_seq",
            "deliveries",
        )
        == expected
    )


def test_layer_reconciliation_reports_rounding_revision_and_missing_user_mismatches(
    run,
):
    def make_sleep(
        sleep_id: str, duration: timedelta, rem_millis: int, user: int | None = 1
    ) -> dict:
        score = {"stage_summary": {"total_rem_sleep_time_milli": rem_millis}}
        return {
            "id": sleep_id,
            "user_id": user,
            "start_time": MONDAY,
            "end_time": MONDAY + duration,
            "score": score,
        }

    sleeps = [
        make_sleep("same", HOUR, 150_000),
        make_sleep("rounded", timedelta(seconds=28_799.6), 90_000),
    ]
    sleeps += [
        make_sleep("revised", HOUR, 0),
        make_sleep("revised", HOUR + MINUTE, 0),
        make_sleep("unowned", HOUR, 0, user=None),
    ]
    assert values(run(canonical.layer_reconciliation, sleep_records=sleeps)) == [
        ("revised", "revised", 61, 60, 0, 0),
        ("rounded", "rounding", 480, 479, 1, 2),
        ("unowned", "mart_only", 60, None, 0, None),
    ]


def test_lab_result_key_hashes_patient_time_and_code(run):
    feed = observations(
        {"effectiveDateTime": "2025-09-01T09:00:00.120+02:00"},
        {"subject": None, "code": None},
    )
    expected_keys = [
        hashlib.md5(text).hexdigest()
        for text in (b"p-2025-09-01 07:00:00.12+00-c", b"-na-na")
    ]
    assert values(
        run(marts.mart_lab_results, observation_feed=feed), "lab_result_key"
    ) == sorted(expected_keys)


def test_heart_rate_zones_flatten_to_separate_columns(run):
    zones = dict(
        zip(
            [
                f"zone_{name}_milli"
                for name in ("zero", "one", "two", "three", "four", "five")
            ],
            count(10),
        )
    )
    pages = [page(1, "workouts", [{"id": "w", "score": {"zone_durations": zones}}])]
    assert values(run(steps.flatten_workouts, api_pages=pages), *zones) == [
        (10, 11, 12, 13, 14, 15)
    ]
