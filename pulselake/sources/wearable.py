"""Definitions of the six wearable API resources and their raw tables."""

from collections.abc import Sequence
from dataclasses import replace

from pulselake.sources.resource import Field, Owner, Resource

WEARABLE = "wearable"
WEARABLE_USER = Owner(WEARABLE, "user_id")

# Schemas of each collection's `score` object, using the API's field names.
CYCLE_SCORE_TYPE = "STRUCT<strain: DOUBLE, kilojoule: DOUBLE, average_heart_rate: DOUBLE, max_heart_rate: DOUBLE>"
SLEEP_SCORE_TYPE = """STRUCT<
    respiratory_rate: DOUBLE, sleep_efficiency_percentage: DOUBLE,
    sleep_consistency_percentage: DOUBLE, sleep_performance_percentage: DOUBLE,
    sleep_needed: STRUCT<
        baseline_milli: BIGINT, need_from_sleep_debt_milli: BIGINT,
        need_from_recent_strain_milli: BIGINT, need_from_recent_nap_milli: BIGINT>,
    stage_summary: STRUCT<
        disturbance_count: INT, sleep_cycle_count: INT,
        total_awake_time_milli: BIGINT, total_in_bed_time_milli: BIGINT,
        total_no_data_time_milli: BIGINT, total_rem_sleep_time_milli: BIGINT,
        total_light_sleep_time_milli: BIGINT, total_slow_wave_sleep_time_milli: BIGINT>>"""
RECOVERY_SCORE_TYPE = """STRUCT<
    recovery_score: DOUBLE, resting_heart_rate: DOUBLE, hrv_rmssd_milli: DOUBLE,
    spo2_percentage: DOUBLE, skin_temp_celsius: DOUBLE, user_calibrating: BOOLEAN>"""
WORKOUT_SCORE_TYPE = """STRUCT<
    strain: DOUBLE, kilojoule: DOUBLE, average_heart_rate: DOUBLE, max_heart_rate: DOUBLE,
    percent_recorded: DOUBLE, distance_meter: DOUBLE,
    altitude_gain_meter: DOUBLE, altitude_change_meter: DOUBLE,
    zone_durations: STRUCT<
        zone_zero_milli: BIGINT, zone_one_milli: BIGINT, zone_two_milli: BIGINT,
        zone_three_milli: BIGINT, zone_four_milli: BIGINT, zone_five_milli: BIGINT>>"""


def _nested_fields(prefix: str, parent: str, sql_type: str, *names: str) -> list[Field]:
    """Map nested fields of the `parent` struct to top-level columns with a common prefix."""
    return [Field(f"{prefix}{name}", sql_type, f"{parent}.{name}") for name in names]


def _heart_rate_fields(prefix: str) -> list[Field]:
    """Build fields that round fractional heart rates to integers, with ties rounded away from zero."""
    names = ("average_heart_rate", "max_heart_rate")
    return [
        Field(f"{prefix}{name}", "INT", f"round(record.score.{name})") for name in names
    ]


_ACCOUNT_ID_FIELD = Field("account_id", "BIGINT", "account_id")
_USER_ID_FIELD = Field("user_id", "BIGINT", "record.user_id")
_UUID_FIELD = Field("id", "STRING", "lower(record.id)")
_INTERVAL_FIELDS = _nested_fields("", "record", "TIMESTAMP", "start", "end")
_SCORE_FIELDS = [
    Field("score_state", "STRING", "record.score_state"),
    Field("score", "STRING", "nullif(get_json_object(raw, '$.score'), '{}')"),
]

PROFILE = Resource(
    name="profile",
    schema="user_id BIGINT, email STRING, first_name STRING, last_name STRING",
    table_name="wearable_raw.user_basic_profile",
    owner=WEARABLE_USER,
    key=("user_id",),
    required=("user_id", "email", "first_name", "last_name"),
    fields=(
        _USER_ID_FIELD,
        *_nested_fields("", "record", "STRING", "email", "first_name", "last_name"),
    ),
)

_MEASUREMENT_FIELDS = (
    _ACCOUNT_ID_FIELD,
    *_nested_fields("", "record", "DOUBLE", "height_meter", "weight_kilogram"),
    Field("max_heart_rate", "INT", "round(record.max_heart_rate)"),
)

# Body records have no user id. The default constant key keeps a single measurement across all accounts.
BODY = Resource(
    name="body",
    schema="height_meter DOUBLE, weight_kilogram DOUBLE, max_heart_rate DOUBLE",
    table_name="wearable_raw.user_body_measurement",
    key=("id",),
    fields=(Field("id", "BOOLEAN", "true"), *_MEASUREMENT_FIELDS),
)
BODY_PER_ACCOUNT = replace(
    BODY,
    table_name="wearable_raw.account_body_measurement",
    key=("account_id",),
    fields=_MEASUREMENT_FIELDS,
)

CYCLES = Resource(
    name="cycles",
    schema=f"id BIGINT, user_id BIGINT, start TIMESTAMP, end TIMESTAMP, score_state STRING, score {CYCLE_SCORE_TYPE}",
    table_name="wearable_raw.cycles",
    owner=WEARABLE_USER,
    key=("id",),
    required=("id", "user_id"),
    day_of="start",
    fields=(
        Field("id", "BIGINT", "record.id"),
        _USER_ID_FIELD,
        *_INTERVAL_FIELDS,
        *_SCORE_FIELDS,
        *_nested_fields("cycle_", "record.score", "DOUBLE", "strain", "kilojoule"),
        *_heart_rate_fields("cycle_"),
        _ACCOUNT_ID_FIELD,
    ),
)

SLEEPS = Resource(
    name="sleeps",
    schema=f"""id STRING, cycle_id BIGINT, user_id BIGINT, start TIMESTAMP, end TIMESTAMP, nap BOOLEAN,
        score_state STRING, score {SLEEP_SCORE_TYPE}""",
    table_name="wearable_raw.sleeps",
    owner=WEARABLE_USER,
    key=("id",),
    required=("id",),
    day_of="start",
    fields=(
        _UUID_FIELD,
        Field("cycle_id", "BIGINT", "record.cycle_id"),
        _USER_ID_FIELD,
        *_INTERVAL_FIELDS,
        Field("nap", "BOOLEAN", "record.nap"),
        *_SCORE_FIELDS,
        Field("sleep_respiratory_rate", "DOUBLE", "record.score.respiratory_rate"),
        *_nested_fields(
            "",
            "record.score",
            "DOUBLE",
            "sleep_efficiency_percentage",
            "sleep_consistency_percentage",
            "sleep_performance_percentage",
        ),
        *_nested_fields(
            "sleep_needed_",
            "record.score.sleep_needed",
            "BIGINT",
            "baseline_milli",
            "need_from_sleep_debt_milli",
            "need_from_recent_strain_milli",
            "need_from_recent_nap_milli",
        ),
        *_nested_fields(
            "sleep_stage_",
            "record.score.stage_summary",
            "INT",
            "disturbance_count",
            "sleep_cycle_count",
        ),
        *_nested_fields(
            "sleep_stage_",
            "record.score.stage_summary",
            "BIGINT",
            "total_awake_time_milli",
            "total_in_bed_time_milli",
            "total_no_data_time_milli",
            "total_rem_sleep_time_milli",
            "total_light_sleep_time_milli",
            "total_slow_wave_sleep_time_milli",
        ),
        _ACCOUNT_ID_FIELD,
    ),
)

RECOVERIES = Resource(
    name="recoveries",
    schema=f"""cycle_id BIGINT, sleep_id STRING, user_id BIGINT, created_at TIMESTAMP, updated_at TIMESTAMP,
        score_state STRING, score {RECOVERY_SCORE_TYPE}""",
    table_name="wearable_raw.recoveries",
    owner=WEARABLE_USER,
    key=("cycle_id",),
    required=("cycle_id",),
    day_of="measured_at",
    fields=(
        Field("cycle_id", "BIGINT", "record.cycle_id"),
        Field("sleep_id", "STRING", "lower(record.sleep_id)"),
        _USER_ID_FIELD,
        *_SCORE_FIELDS,
        Field("recovery_score_value", "DOUBLE", "record.score.recovery_score"),
        *_nested_fields(
            "recovery_",
            "record.score",
            "DOUBLE",
            "resting_heart_rate",
            "hrv_rmssd_milli",
            "spo2_percentage",
            "skin_temp_celsius",
        ),
        Field("recovery_user_calibrating", "BOOLEAN", "record.score.user_calibrating"),
        # The source timestamp from the API. The table's `created_at` and `updated_at` are ingestion times.
        Field(
            "measured_at", "TIMESTAMP", "coalesce(record.created_at, record.updated_at)"
        ),
        _ACCOUNT_ID_FIELD,
    ),
)

WORKOUTS = Resource(
    name="workouts",
    schema=f"""id STRING, v1_id BIGINT, user_id BIGINT, sport_name STRING, start TIMESTAMP, end TIMESTAMP,
        score_state STRING, score {WORKOUT_SCORE_TYPE}""",
    table_name="wearable_raw.workouts",
    owner=WEARABLE_USER,
    key=("id",),
    required=("id",),
    day_of="start",
    fields=(
        _UUID_FIELD,
        Field("v1_id", "BIGINT", "record.v1_id"),
        _USER_ID_FIELD,
        Field("sport_name", "STRING", "record.sport_name"),
        *_INTERVAL_FIELDS,
        *_SCORE_FIELDS,
        *_nested_fields("workout_", "record.score", "DOUBLE", "strain", "kilojoule"),
        *_heart_rate_fields("workout_"),
        *_nested_fields(
            "workout_",
            "record.score",
            "DOUBLE",
            "percent_recorded",
            "distance_meter",
            "altitude_gain_meter",
            "altitude_change_meter",
        ),
        *_nested_fields(
            "",
            "record.score.zone_durations",
            "BIGINT",
            "zone_zero_milli",
            "zone_one_milli",
            "zone_two_milli",
            "zone_three_milli",
            "zone_four_milli",
            "zone_five_milli",
        ),
        _ACCOUNT_ID_FIELD,
    ),
)

# Collections are paginated; the other two resources are single objects.
COLLECTIONS = (CYCLES, SLEEPS, RECOVERIES, WORKOUTS)
RESOURCES = (PROFILE, BODY, *COLLECTIONS)
# Collections whose records have start and end timestamps.
INTERVAL_RESOURCES = (CYCLES, SLEEPS, WORKOUTS)
COLLECTION_NAMES = [resource.name for resource in COLLECTIONS]


def get_resources_by_name(names: Sequence[str] | None) -> list[Resource]:
    """Return the named resources, or all six if no names are given. Raise ValueError for an unknown name."""
    by_name = {resource.name: resource for resource in RESOURCES}
    if unknown_names := [name for name in names or () if name not in by_name]:
        raise ValueError(
            f"unknown resource {', '.join(unknown_names)}; choose from {', '.join(by_name)}"
        )
    return [resource for resource in RESOURCES if not names or resource.name in names]
