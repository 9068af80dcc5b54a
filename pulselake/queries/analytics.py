"""Analytics and audit queries computed directly from the landing tables."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import (
    audits,
    census,
    days,
    labs,
    people,
    sleep,
    training,
    vitals,
)
from pulselake.analytics.recovery_model import predict_recovery
from pulselake.analytics.sleep_patterns import cluster_nights
from pulselake.analytics.sport_classifier import classify_sports
from pulselake.analytics.unusual_mornings import detect_morning_anomalies
from pulselake.models import marts
from pulselake.queries.shared import compute_mart_rows, parse_report_observations
from pulselake.sources.fhir import OBSERVATIONS, PATIENTS
from pulselake.sources.landing import Landing
from pulselake.sources.pages import scan_pages
from pulselake.sources.wearable import (
    BODY,
    COLLECTIONS,
    CYCLES,
    PROFILE,
    RECOVERIES,
    SLEEPS,
    WORKOUTS,
)

logger = logging.getLogger(__name__)

HOLDOUT_START = datetime(2025, 9, 15, tzinfo=timezone.utc)


def latest_log_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync status: the latest API response for each account and resource."""
    return audits.get_sync_status(Landing(spark, data_dir).table("api_pages"))


def orphan_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in sleeps and recoveries that reference a missing record or another user's record."""
    landing = Landing(spark, data_dir)
    return audits.find_invalid_references(
        landing.current(CYCLES), landing.current(SLEEPS), landing.current(RECOVERIES)
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path and JSON type in the API records to detect schema drift."""
    return census.profile_json_fields(
        scan_pages(Landing(spark, data_dir).table("api_pages"))
    )


def recovery_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each recovery, which the raw table does not retain."""
    return audits.build_recovery_history(
        Landing(spark, data_dir).deliveries(RECOVERIES)
    )


def user_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sleep, workouts and vitals per user and day."""
    landing = Landing(spark, data_dir)
    mart_dfs = [
        compute_mart_rows(landing, mart)
        for mart in (marts.SLEEP_SESSIONS, marts.WORKOUTS, marts.VITALS)
    ]
    return days.build_daily_summary(*mart_dfs)


def cycle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cycle with its recovery, main sleep and nap count."""
    landing = Landing(spark, data_dir)
    return days.build_cycle_facts(
        landing.current(CYCLES), landing.current(RECOVERIES), landing.current(SLEEPS)
    )


def wear_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive days with data, and the gaps that may need a backfill."""
    return days.compute_wear_streaks(Landing(spark, data_dir).current(CYCLES))


def active_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users with data per day and over a trailing 28-day window."""
    landing = Landing(spark, data_dir)
    return days.estimate_active_users(
        [resource.flatten(landing.decoded(resource)) for resource in COLLECTIONS]
    )


def workout_cycle_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each workout to the cycle it started in and that cycle's recovery score."""
    landing = Landing(spark, data_dir)
    assigned = training.assign_cycles(
        landing.current(WORKOUTS), landing.current(CYCLES), landing.current(RECOVERIES)
    )
    return assigned.select(
        "workout_id", "user_id", "start_time", "cycle_id", "recovery_score"
    )


def workout_relative_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each workout's fraction of max heart rate and kcal per kg, using body measurements as of its start."""
    landing = Landing(spark, data_dir)
    workouts = landing.current(
        WORKOUTS, ["record.score.average_heart_rate AS exact_heart_rate"]
    )
    measurements = landing.deliveries(
        BODY, ["record.max_heart_rate AS exact_heart_rate"]
    )
    return training.compute_relative_intensity(workouts, measurements)


def weekly_training_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workouts by week and sport, with subtotals for each and a grand total."""
    return training.build_weekly_rollup(Landing(spark, data_dir).current(WORKOUTS))


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three workouts by strain for each user and sport."""
    return training.get_personal_bests(Landing(spark, data_dir).current(WORKOUTS))


def fitness_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-term fitness and short-term fatigue per user and day."""
    return training.compute_fitness_fatigue(Landing(spark, data_dir).current(WORKOUTS))


def weekly_sleep_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and needed sleep per user and week."""
    return sleep.compute_weekly_sleep_debt(Landing(spark, data_dir).current(SLEEPS))


def sleep_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or briefly interrupted sleep sessions into episodes."""
    return sleep.merge_sleep_episodes(Landing(spark, data_dir).current(SLEEPS))


def vital_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily vitals with the user's rolling baseline over the preceding four weeks."""
    return vitals.compute_baselines(Landing(spark, data_dir).current(RECOVERIES))


def vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly population percentiles for each vital."""
    return vitals.compute_weekly_percentiles(
        Landing(spark, data_dir).current(RECOVERIES)
    )


def strain_recovery_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user correlation between daily strain and the next morning's recovery."""
    landing = Landing(spark, data_dir)
    return vitals.compute_strain_recovery_correlation(
        landing.current(CYCLES), landing.current(RECOVERIES)
    )


def lab_range_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab results by reference range status, along with the reported flags that conflict with it."""
    return labs.summarize_reference_ranges(
        Landing(spark, data_dir).current(OBSERVATIONS)
    )


def lab_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of results per patient and test, with the change from the previous result."""
    return labs.compute_trends(Landing(spark, data_dir).current(OBSERVATIONS))


def lab_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population median and central 95 percent interval for each test."""
    return labs.compute_value_percentiles(
        Landing(spark, data_dir).current(OBSERVATIONS)
    )


def lab_vitals_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each lab result with the patient's wearable vitals from the week before sample collection."""
    landing = Landing(spark, data_dir)
    user_mapping = people.map_patients_to_users(
        landing.current(PATIENTS), landing.current(PROFILE)
    )
    return labs.enrich_with_vitals(
        landing.current(OBSERVATIONS), user_mapping, landing.current(RECOVERIES)
    )


def report_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text test name in the reports to a code, or to null if no coded result matches."""
    landing = Landing(spark, data_dir)
    return labs.build_code_mapping(
        parse_report_observations(landing), landing.current(OBSERVATIONS)
    )


def recovery_score_model(
    spark: SparkSession, data_dir: str, test_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Return actual recovery scores with predictions from sleep and prior strain, and log the holdout RMSE."""
    landing = Landing(spark, data_dir)
    forecast = predict_recovery(
        *map(landing.current, (RECOVERIES, SLEEPS, CYCLES)), test_from
    )
    logger.info(
        "held-out RMSE %s, against %s for the training mean",
        forecast.test_rmse,
        forecast.baseline_rmse,
    )
    return forecast.predictions


def sport_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sport for each scored workout and log the test accuracy."""
    workouts = Landing(spark, data_dir).current(
        WORKOUTS, ["record.score IS NOT NULL AS scored"]
    )
    result = classify_sports(workouts.filter("scored"))
    logger.info(
        "test accuracy %s, against %s for the commonest sport",
        result.test_accuracy,
        result.baseline_accuracy,
    )
    return result.predictions


def sleep_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each night to one of four sleep pattern clusters, and log the cluster sizes and centroids."""
    clustering = cluster_nights(Landing(spark, data_dir).current(SLEEPS))
    logger.info("clusters, with centres in minutes: %s", clustering.clusters)
    return clustering.nights


def unusual_morning_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each morning's vitals by multivariate distance from the user's baseline and flag anomalies."""
    landing = Landing(spark, data_dir)
    return detect_morning_anomalies(
        landing.current(RECOVERIES), landing.current(SLEEPS)
    )
