"""Staging views: raw tables with analyst-friendly column names and units. No rows are filtered out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.units import MILLIS_PER_MINUTE, to_whole_minutes

# Raw source column for each sleep stage. The service calls deep sleep "slow-wave sleep".
STAGE_MILLIS = {
    "rem": "sleep_stage_total_rem_sleep_time_milli",
    "deep": "sleep_stage_total_slow_wave_sleep_time_milli",
    "light": "sleep_stage_total_light_sleep_time_milli",
    "awake": "sleep_stage_total_awake_time_milli",
}

# The five recovery vitals and their units.
VITAL_UNITS = {
    "recovery_score": "score",
    "resting_hr": "bpm",
    "hrv_rmssd": "ms",
    "spo2_pct": "percent",
    "skin_temp_celsius": "C",
}


def stage_sleeps(sleeps: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage sleep records, converting sleep stage durations to whole minutes."""
    stage_minutes = [
        to_whole_minutes(F.col(millis_col), MILLIS_PER_MINUTE).alias(f"{stage}_minutes")
        for stage, millis_col in STAGE_MILLIS.items()
    ]
    return sleeps.select(
        F.expr("id AS raw_id"),
        "user_id",
        F.expr("start AS start_time"),
        F.expr("end AS end_time"),
        F.expr("sleep_efficiency_percentage AS efficiency_pct"),
        F.expr("sleep_respiratory_rate AS respiratory_rate"),
        *stage_minutes,
        "raw",
        *keep,
    )


def stage_workouts(workouts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage workouts, including the strain, distance and altitude columns that the mart omits."""
    return workouts.selectExpr(
        "id AS raw_id",
        "user_id",
        "start AS start_time",
        "end AS end_time",
        "sport_name AS sport",
        "workout_average_heart_rate AS average_hr",
        "workout_max_heart_rate AS max_hr",
        "workout_strain AS strain",
        "workout_kilojoule AS energy_kj",
        "workout_distance_meter AS distance_m",
        "workout_altitude_gain_meter AS altitude_gain_m",
        "workout_altitude_change_meter AS altitude_change_m",
        "raw",
        *keep,
    )


def stage_recoveries(recoveries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage recoveries, with the five vitals in wide format and the source timestamp, if present."""
    return recoveries.selectExpr(
        "cycle_id AS raw_id",
        "user_id",
        "measured_at AS measure_time",
        "recovery_score_value AS recovery_score",
        "recovery_resting_heart_rate AS resting_hr",
        "recovery_hrv_rmssd_milli AS hrv_rmssd",
        "recovery_spo2_percentage AS spo2_pct",
        "recovery_skin_temp_celsius AS skin_temp_celsius",
        "raw",
        *keep,
    )


def stage_observations(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage lab observations, whether coded or parsed from reports."""
    return observations.selectExpr(
        "id AS raw_id",
        "patient_id",
        "code",
        "code_display AS test_name",
        "effective_datetime AS collected_at",
        "value_num",
        "value_text",
        "unit",
        "reference_low",
        "reference_high",
        "abnormal_flag",
        "raw",
        *keep,
    )


def unpivot_vitals(staged_df: DataFrame) -> DataFrame:
    """Unpivot the five vitals into rows of `metric`, `value` and `unit` in a single scan. Null values are dropped."""
    id_columns = [name for name in staged_df.columns if name not in VITAL_UNITS]
    unit_by_metric = F.map_from_arrays(
        F.lit(list(VITAL_UNITS)), F.lit(list(VITAL_UNITS.values()))
    )
    vitals_df = staged_df.unpivot(
        id_columns, list(VITAL_UNITS), "metric", "value"
    ).filter("value IS NOT NULL")
    return vitals_df.withColumn("unit", unit_by_metric[F.col("metric")])
