"""Streaming jobs that keep derived tables correct when records arrive late, are rescored or change date.

Each micro-batch's keys are looked up in a narrow table of applied versions to find the records' previous
date partitions. All other reads and writes are limited to those partitions and the new ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulselake.analytics.training import compute_daily_totals
from pulselake.functions.times import utc_day
from pulselake.models import marts, staging
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import last_per_key
from pulselake.sources.landing import decode_landed
from pulselake.sources.resource import ARRIVAL_TYPE
from pulselake.sources.wearable import RECOVERIES, WORKOUTS
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Table, Warehouse

LIVE_VITALS = TableSpec(
    "marts.live_vitals",
    key=("cycle_id",),
    columns="""cycle_id BIGINT, metric STRING, vital_key STRING, user_id BIGINT, measure_time TIMESTAMP,
        value DOUBLE, unit STRING""",
    day_of="measure_time",
)
DAILY_WORKOUT_TOTALS = TableSpec(
    "marts.daily_workout_totals",
    key=("user_id", "day"),
    columns="user_id BIGINT, day DATE, workouts BIGINT, calories DOUBLE, max_strain DOUBLE",
    day_of="day",
    key_fixes_day=True,
)

# These tables track which version of each record the derived table reflects. They are written after
# the derived table, so a micro-batch that fails between the two writes is reapplied in full.
APPLIED_RECOVERIES = TableSpec(
    "meta.applied_recoveries",
    key=("cycle_id",),
    columns=f"cycle_id BIGINT, measure_time TIMESTAMP, arrival {ARRIVAL_TYPE}",
    day_of="measure_time",
)
APPLIED_WORKOUTS = TableSpec(
    "meta.applied_workouts",
    key=("id",),
    columns=f"""id STRING, user_id BIGINT, start TIMESTAMP, workout_kilojoule DOUBLE, workout_strain DOUBLE,
        arrival {ARRIVAL_TYPE}""",
    day_of="start",
)


def live_vitals(warehouse: Warehouse, recovery_records: DataFrame) -> DataStreamWriter:
    """Maintain the vitals from each recovery's latest arrival, deleting values missing from the new version."""
    vitals_table = warehouse.table(LIVE_VITALS)
    applied_table = warehouse.table(APPLIED_RECOVERIES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            deliveries_df = RECOVERIES.accepted(decode_landed(batch_df, RECOVERIES))
            staged_df = staging.stage_recoveries(
                deliveries_df, ["cycle_id", "arrival", "received_at"]
            ).drop("raw")
            timestamped_df = staged_df.withColumn(
                "measure_time", F.coalesce("measure_time", "received_at")
            )
            updates_df = scratch.keep(
                _get_newer_deliveries(applied_table, timestamped_df)
            )
            superseded_df = _get_superseded_rows(updates_df)
            old_partitions = applied_table.partitions_for(superseded_df)
            vitals_table.merge(
                marts.vitals(updates_df, ["cycle_id"]).drop("source"),
                superseded_df,
                old_partitions,
            )
            applied_table.merge(
                updates_df.select(*superseded_df.columns), partitions=old_partitions
            )

    return recovery_records.writeStream.foreachBatch(process_batch)


def daily_workout_totals(
    warehouse: Warehouse, workout_records: DataFrame
) -> DataStreamWriter:
    """Maintain daily workout totals for each user.

    A maximum cannot be retracted incrementally, so the aggregates are recomputed for each changed
    workout's old and new days. No other day is written.
    """
    totals_table = warehouse.table(DAILY_WORKOUT_TOTALS)
    applied_table = warehouse.table(APPLIED_WORKOUTS)
    day = utc_day("start").alias("day")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            deliveries_df = WORKOUTS.accepted(decode_landed(batch_df, WORKOUTS)).select(
                *applied_table.read(()).columns
            )
            changes_df = scratch.keep(
                _get_newer_deliveries(applied_table, deliveries_df)
            )
            updates_df = changes_df.drop("superseded")
            superseded_df = _get_superseded_rows(changes_df)
            user_days_df = (
                updates_df.unionByName(superseded_df)
                .select("user_id", day)
                .dropna()
                .distinct()
            )
            affected_partitions = totals_table.partitions_for(user_days_df)
            existing_df = lookup_join(
                applied_table.read(affected_partitions).select("*", day),
                user_days_df,
                ["user_id", "day"],
                "semi",
            )
            merged_df = (
                existing_df.drop("day")
                .join(updates_df, "id", "anti")
                .unionByName(updates_df)
            )
            totals_table.merge(
                compute_daily_totals(merged_df), user_days_df, affected_partitions
            )
            applied_table.merge(
                updates_df, partitions=applied_table.partitions_for(superseded_df)
            )

    return workout_records.writeStream.foreachBatch(process_batch)


def _get_newer_deliveries(applied_table: Table, deliveries_df: DataFrame) -> DataFrame:
    """Return each key's latest delivery if it is newer than any applied row, with that row as `superseded`."""
    key_columns = list(applied_table.spec.key)
    applied_df = applied_table.matching(deliveries_df).selectExpr(
        *key_columns, "struct(*) AS superseded"
    )
    joined_df = last_per_key(deliveries_df, key_columns).join(
        applied_df, key_columns, "left"
    )
    return joined_df.filter("superseded IS NULL OR arrival > superseded.arrival")


def _get_superseded_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("superseded IS NOT NULL").select("superseded.*")
