"""Backfill the streaming jobs from landing tables: process the first load, restart, then process the rest."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulselake.models.identity import IDENTITY_ATTRIBUTES, IDENTITIES
from pulselake.plans.documents import read_documents
from pulselake.queries.shared import read_raw_records, create_seeded_warehouse
from pulselake.sources.documents import landed_uploads
from pulselake.sources.landing import Landing
from pulselake.sources.wearable import COLLECTIONS, PROFILE, WEARABLE
from pulselake.storage.scratch import scratch_folder
from pulselake.storage.warehouse import Warehouse
from pulselake.streaming import ingest, marts, monitors
from pulselake.streaming.files import StreamJob, replay, state_partitions


def _first_load_split_filters(landing: Landing, table: str) -> list[Column]:
    is_first_load = F.col("batch_no") == landing.loads(table)[0].batch_no
    return [is_first_load, ~is_first_load]


def _backfill(
    landing: Landing, table: str, job: StreamJob, warehouse: Warehouse | None = None
) -> Warehouse:
    warehouse = warehouse or Warehouse.in_scratch(landing.spark)
    replay(
        landing,
        [table],
        _first_load_split_filters(landing, table),
        partial(job, warehouse),
    )
    return warehouse


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all API pages into the raw tables and return the stored records."""
    warehouse = _backfill(Landing(spark, data_dir), "api_pages", ingest.raw_tables)
    return read_raw_records(
        warehouse,
        [PROFILE, *COLLECTIONS],
        "user_id",
        "score_state",
        "main_score",
        "page_id",
    )


def stream_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads into the document store and return each document's parse status."""

    def ingest_uploads(
        warehouse: Warehouse, lab_files_df: DataFrame
    ) -> DataStreamWriter:
        return ingest.ingest_new_documents(warehouse, landed_uploads(lab_files_df))

    documents_df = read_documents(
        _backfill(Landing(spark, data_dir), "lab_files", ingest_uploads)
    )
    return documents_df.selectExpr(
        "sha256",
        "batch_no AS first_batch",
        "parsed_at IS NOT NULL AS parsed",
        "observations",
    )


def stream_identity_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all profiles into the identity table and return the wearable users."""
    landing = Landing(spark, data_dir)
    warehouse = _backfill(
        landing,
        "profile_records",
        ingest.identity_registry,
        create_seeded_warehouse(landing),
    )
    users_df = (
        warehouse.table(IDENTITIES).read().filter(F.col("source_system") == WEARABLE)
    )
    return users_df.select(
        "source_user_id", "internal_user_id", "is_new", *IDENTITY_ATTRIBUTES
    )


def stream_vitals_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vitals from the latest version of each record in the recovery stream."""
    return (
        _backfill(Landing(spark, data_dir), "recovery_records", marts.live_vitals)
        .table(marts.LIVE_VITALS)
        .read()
    )


def stream_daily_workout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the workout stream into daily totals per user."""
    warehouse = _backfill(
        Landing(spark, data_dir), "workout_records", marts.daily_workout_totals
    )
    return warehouse.table(marts.DAILY_WORKOUT_TOTALS).read()


def stream_abnormal_lab_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per abnormal lab result, from its first version outside the reference range."""
    warehouse = _backfill(
        Landing(spark, data_dir), "observation_feed", monitors.abnormal_lab_alerts
    )
    return warehouse.table(monitors.LAB_ALERTS).read().drop("batch_no")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Count responses and failures per resource and 15-minute window, using `partitions` state partitions."""
    with state_partitions(spark, partitions):
        warehouse = _backfill(
            Landing(spark, data_dir), "api_pages", monitors.fetch_health
        )
    return warehouse.table(monitors.FETCH_HEALTH).read()


def stream_sleep_recovery_pairs(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Pair scored sleeps with their recoveries in a stream-stream join, using `partitions` state partitions."""
    landing = Landing(spark, data_dir)
    output_dir = scratch_folder(spark)
    tables = ["sleep_records", "recovery_records"]
    # Watermarks require batches in event-time order, which load order does not guarantee.
    is_early = F.col("received_at") <= F.lit(landing.loads(*tables)[0].run_time)
    with state_partitions(spark, partitions):
        replay(
            landing,
            tables,
            [is_early, ~is_early],
            partial(monitors.sleep_recovery_pairs, output_dir),
        )
    return spark.read.schema(monitors.PAIR_COLUMNS).parquet(output_dir)
