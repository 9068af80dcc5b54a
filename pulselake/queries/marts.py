"""Full builds, incremental updates and data quality checks for the marts."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics.audits import detect_mart_drift
from pulselake.models import marts, staging
from pulselake.models.marts import (
    LAB_RESULTS,
    MARTS,
    SLEEP_SESSIONS,
    VITALS,
    WORKOUTS,
    Mart,
)
from pulselake.operators.incremental import MarkPolicy
from pulselake.operators.merge import upsert_latest
from pulselake.plans.marts import build_check_report, update_mart
from pulselake.queries import RUN_TIME
from pulselake.queries.shared import compute_mart_rows
from pulselake.session import run_concurrently
from pulselake.sources.landing import Landing
from pulselake.storage.warehouse import Warehouse


def _build_full_mart(
    spark: SparkSession, data_dir: str, mart: Mart, run_time: datetime = RUN_TIME
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    update_mart(
        warehouse, mart, run_time, raw=Landing(spark, data_dir).current(mart.source)
    )
    return warehouse.table(mart.table).read().drop("raw")


def _update_per_load(
    warehouse: Warehouse, data_dir: str, mart: Mart, policy: MarkPolicy = MarkPolicy()
) -> DataFrame:
    """Upsert each load into the raw table, then incrementally update the mart from that table.

    A DataFrame is a snapshot of the table at read time, so each mart update can run
    concurrently with the next load's upsert.
    """
    raw_table = warehouse.table(mart.source.table)
    pending_updates = []
    for load in Landing(warehouse.spark, data_dir).loads_of(mart.source):
        run_concurrently(
            warehouse.spark,
            [
                *pending_updates,
                partial(upsert_latest, raw_table, load.deliveries(mart.source)),
            ],
        )
        audit_columns = {"loaded_batch": load.batch_no}
        pending_updates = [
            partial(
                update_mart,
                warehouse,
                mart,
                load.run_time,
                policy,
                raw=raw_table.read(),
                stamp=audit_columns,
            )
        ]
    run_concurrently(warehouse.spark, pending_updates)
    return warehouse.table(mart.table).read().drop("raw")


def stage_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over the latest version of each workout."""
    return staging.stage_workouts(
        Landing(spark, data_dir).current(WORKOUTS.source)
    ).drop("raw")


def mart_sleep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sleep mart: one row per session, with its duration and minutes per sleep stage."""
    return _build_full_mart(spark, data_dir, SLEEP_SESSIONS)


def mart_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the workout mart: one row per workout, with calories and heart rates."""
    return _build_full_mart(spark, data_dir, WORKOUTS)


def mart_vitals(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the vitals mart: up to five measurements per recovery, each with a surrogate key.

    Missing timestamps default to `run_time`.
    """
    return _build_full_mart(spark, data_dir, VITALS, run_time)


def mart_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lab mart: one row per observation, with a surrogate key and the value as text."""
    return _build_full_mart(spark, data_dir, LAB_RESULTS)


def mart_sleep_sessions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sleep mart incrementally, tagging each row with the batch that wrote it."""
    return _update_per_load(Warehouse.in_scratch(spark), data_dir, SLEEP_SESSIONS)


def mart_workouts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the workout mart incrementally, tagging each row with the batch that wrote it."""
    return _update_per_load(Warehouse.in_scratch(spark), data_dir, WORKOUTS)


def mart_vitals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vitals mart incrementally.

    A recovery without a timestamp is inserted again on every run, using that run's time.
    """
    return _update_per_load(Warehouse.in_scratch(spark), data_dir, VITALS)


def mart_lab_results_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lab mart incrementally, tagging each row with the batch that wrote it."""
    return _update_per_load(Warehouse.in_scratch(spark), data_dir, LAB_RESULTS)


def mart_per_user_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sleep mart incrementally with a per-user watermark.

    This prevents one user's newer data from causing other users' sessions to be skipped.
    """
    return _update_per_load(
        Warehouse.in_scratch(spark), data_dir, SLEEP_SESSIONS, MarkPolicy(per="user_id")
    )


def mart_lookback_merge(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Build the workout mart incrementally, merging late-arriving and rescored workouts within the lookback window."""
    return _update_per_load(
        Warehouse.in_scratch(spark), data_dir, WORKOUTS, MarkPolicy(lookback=lookback)
    )


def mart_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sleep sessions that incremental updates missed or left stale. `update_mart(rebuild=True)` repairs them."""
    warehouse = Warehouse.in_scratch(spark)
    incremental_df = _update_per_load(warehouse, data_dir, SLEEP_SESSIONS)
    staged_df = staging.stage_sleeps(
        warehouse.table(SLEEP_SESSIONS.source.table).read(), ["arrival"]
    )
    return detect_mart_drift(
        incremental_df, marts.sleep_sessions(staged_df, ["arrival"]), SLEEP_SESSIONS.key
    ).selectExpr(
        "sleep_id",
        "drift",
        "user_id",
        "start_time",
        "loaded_batch",
        "arrival.batch_no AS latest_batch",
    )


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the workout mart from the first load, then update it with a model that adds and drops columns."""

    def build_revised_workouts(staged_df: DataFrame) -> DataFrame:
        return marts.workouts(staged_df, ["strain", "distance_m"]).drop(
            "max_heart_rate"
        )

    warehouse = Warehouse.in_scratch(spark)
    landing = Landing(spark, data_dir)
    first_load = landing.loads_of(WORKOUTS.source)[0]
    update_mart(
        warehouse,
        WORKOUTS,
        raw=first_load.current(WORKOUTS.source),
        stamp={"model_version": 1},
    )
    revised_mart = replace(WORKOUTS, model=build_revised_workouts)
    update_mart(
        warehouse,
        revised_mart,
        raw=landing.current(WORKOUTS.source),
        stamp={"model_version": 2},
    )
    return (
        warehouse.table(WORKOUTS.table)
        .read()
        .selectExpr("* EXCEPT (raw, model_version)", "model_version")
    )


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the twelve not-null and four uniqueness checks on full builds of the marts."""
    landing = Landing(spark, data_dir)
    return build_check_report(
        {mart: compute_mart_rows(landing, mart) for mart in MARTS}
    )
