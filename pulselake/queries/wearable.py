"""Queries that ingest landed API pages into the raw wearable tables."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.operators.frames import count_rows_per_frame, union_all
from pulselake.operators.lookup import filter_by_keys
from pulselake.plans.fetch import (
    fetch_and_load,
    get_first_responses,
    count_stored_rows_per_fetch,
)
from pulselake.plans.load import QUARANTINE
from pulselake.plans.maintenance import reset_wearable_tables
from pulselake.plans.wearable import ingest_pages, write_feed
from pulselake.queries import SINCE, UNTIL
from pulselake.queries.shared import read_raw_records, typed_columns
from pulselake.sources.landing import Landing
from pulselake.sources.paging import fetch_collections
from pulselake.sources.resource import ARRIVAL_TYPE, Resource
from pulselake.sources.wearable import (
    BODY,
    BODY_PER_ACCOUNT,
    COLLECTION_NAMES,
    COLLECTIONS,
    CYCLES,
    PROFILE,
    RECOVERIES,
    RESOURCES,
    SLEEPS,
    WORKOUTS,
)
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch, scratch_folder
from pulselake.storage.warehouse import Table, Warehouse


def page_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records from valid pages by resource, and return each one's position, key and raw JSON."""
    feed_df = write_feed(
        Warehouse.in_scratch(spark),
        Landing(spark, data_dir).table("api_pages"),
        scratch_folder(spark),
    )
    return feed_df.selectExpr(
        "arrival.seq AS page_id",
        "arrival.position",
        "arrival.batch_no",
        "resource",
        "record_key",
        "raw",
    )


def required_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined record's page, position and first missing required field."""
    warehouse = Warehouse.in_scratch(spark)
    write_feed(
        warehouse, Landing(spark, data_dir).table("api_pages"), scratch_folder(spark)
    )
    return (
        warehouse.table(QUARANTINE)
        .read()
        .filter("is_record")
        .withColumn("place", F.from_json("arrival", ARRIVAL_TYPE))
        .selectExpr(
            "place.seq AS page_id", "place.position", "resource", "account_id", "reason"
        )
    )


def paged_window_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow pagination cursors through the landed pages and report whether each fetch completed."""
    return fetch_collections(
        lambda _: Landing(spark, data_dir).table("api_pages")
    ).walks


def wearable_fetch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and load using landed pages to simulate the API, and return a summary per account and resource."""
    return fetch_and_load(
        Warehouse.in_scratch(spark),
        lambda _: Landing(spark, data_dir).table("api_pages"),
    ).accounts


def daily_fetch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily refresh for each load, replacing the previous day's data where the fetch completed.

    Landed pages simulate the API. Returns counts per load, account and resource: records fetched, records loaded,
    rows deleted by the refresh, and rows whose final stored version came from that load.
    """
    warehouse = Warehouse.in_scratch(spark)
    landing = Landing(spark, data_dir)
    pages_df = landing.table("api_pages")
    group_keys = ["batch_no", "account_id", "resource"]
    fetches_df = Scratch(spark).keep(
        get_first_responses(
            pages_df.filter(F.col("resource").isin([r.name for r in RESOURCES]))
        )
    )

    def run_refresh(load: Landing) -> DataFrame:
        fetch_pages_df = filter_by_keys(
            pages_df,
            fetches_df.filter(F.col("batch_no") == load.batch_no),
            ["fetch_id"],
        )
        result = fetch_and_load(
            warehouse,
            lambda _: fetch_pages_df,
            daily_refresh=True,
            run_time=load.run_time,
        )
        report_df = result.delivered.join(result.deleted, group_keys[1:], "left")
        return Scratch(spark).keep(
            report_df.withColumn("batch_no", F.lit(load.batch_no))
        )

    run_reports_df = union_all(
        [run_refresh(load) for load in landing.loads("api_pages")]
    )
    stored_counts_df = (
        count_stored_rows_per_fetch(warehouse, RESOURCES, fetches_df)
        .groupBy(*group_keys)
        .agg(F.sum("rows_stored").alias("stored"))
    )
    count_exprs = [
        "zeroifnull(rows_deleted) AS rows_deleted",
        "zeroifnull(stored) AS rows_stored",
    ]
    return run_reports_df.join(stored_counts_df, group_keys, "left").selectExpr(
        *group_keys, "records_fetched", "records_loaded", *count_exprs, "status"
    )


def wearable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pages into the six raw tables and return a summary per resource."""
    warehouse = Warehouse.in_scratch(spark)
    report_df = ingest_pages(warehouse, Landing(spark, data_dir).table("api_pages"))
    tables = {
        resource.name: warehouse.table(resource.table).read() for resource in RESOURCES
    }
    return report_df.join(
        count_rows_per_frame(tables, "resource", "rows_stored"), "resource"
    ).select(
        "resource",
        "records_fetched",
        "records_loaded",
        "rows_stored",
        "bad_pages",
        "status",
        "error",
        "started_at",
        "finished_at",
    )


def wearable_window_ingest(
    spark: SparkSession, data_dir: str, since: datetime = SINCE, until: datetime = UNTIL
) -> DataFrame:
    """Load all profiles, plus the cycles, sleeps and recoveries within a time window."""
    warehouse = Warehouse.in_scratch(spark)
    resources = [PROFILE, CYCLES, SLEEPS, RECOVERIES]
    pages_df = Landing(spark, data_dir).table("api_pages")
    ingest_pages(
        warehouse, pages_df, [resource.name for resource in resources], since, until
    )
    return read_raw_records(warehouse, resources, "user_id", "start_time", "page_id")


def daily_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply loads in order and return the stored records; each daily load replaces the previous day's data."""
    warehouse = Warehouse.in_scratch(spark)
    ingest_pages(
        warehouse,
        Landing(spark, data_dir).table("api_pages"),
        COLLECTION_NAMES,
        daily_refresh=True,
    )
    return read_raw_records(
        warehouse, COLLECTIONS, "user_id", "start_time", "score_state", "page_id"
    )


def reset_and_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rebuild: load all batches, reset the tables, reload the daily batches, then backfill history.

    Returns each record's source page ID before the reset, after the daily loads, and after the backfill.
    """
    warehouse = Warehouse.in_scratch(spark)
    pages_df = Landing(spark, data_dir).table("api_pages")
    is_daily = dict(
        pages_df.groupBy("batch_no").agg(F.bool_or("daily_refresh")).collect()
    )

    def ingest_and_read(batches: list[int], page_column: str) -> DataFrame:
        ingest_pages(
            warehouse, pages_df, COLLECTION_NAMES, daily_refresh=True, batches=batches
        )
        return read_raw_records(warehouse, COLLECTIONS, "page_id").withColumnRenamed(
            "page_id", page_column
        )

    before_reset_df = ingest_and_read(list(is_daily), "page_before")
    reset_wearable_tables(warehouse)
    after_daily_df = ingest_and_read(
        [batch for batch in is_daily if is_daily[batch]], "page_daily"
    )
    after_backfill_df = ingest_and_read(
        [batch for batch in is_daily if not is_daily[batch]], "page_after"
    )
    snapshots_df = union_all([before_reset_df, after_daily_df, after_backfill_df])
    return snapshots_df.groupBy("resource", "record_key").agg(
        *[F.max(name).alias(name) for name in snapshots_df.columns[2:]]
    )


class _FailingWarehouse(Warehouse):
    """A warehouse that raises on access to the sleep and workout tables to simulate a partially written load."""

    def table(self, spec: TableSpec) -> Table:
        if spec in (SLEEPS.table, WORKOUTS.table):
            raise InterruptedError(f"{spec.name} cannot be reached")
        return super().table(spec)


def wearable_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: load batches in order, interrupt the last one, then rerun it twice."""
    warehouse = Warehouse.in_scratch(spark)
    *earlier_batches, last_batch_df = [
        load.table("api_pages") for load in Landing(spark, data_dir).loads("api_pages")
    ]
    for batch_df in earlier_batches:
        ingest_pages(warehouse, batch_df)
    with suppress(InterruptedError):
        ingest_pages(_FailingWarehouse(spark, warehouse.root), last_batch_df)
    for _ in range(2):
        ingest_pages(Warehouse(spark, warehouse.root), last_batch_df)
    return read_raw_records(
        warehouse,
        [PROFILE, *COLLECTIONS],
        "user_id",
        "page_id",
        "created_at",
        "updated_at",
    )


def _load_raw_table(
    spark: SparkSession, data_dir: str, resource: Resource
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    ingest_pages(
        warehouse, Landing(spark, data_dir).table("api_pages"), [resource.name]
    )
    return (
        warehouse.table(resource.table)
        .read()
        .selectExpr(*typed_columns(resource), "created_at", "updated_at")
    )


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest complete profile for each user."""
    return _load_raw_table(spark, data_dir, PROFILE).drop("created_at")


def load_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw cycle table with the latest version of each cycle, flattened."""
    return _load_raw_table(spark, data_dir, CYCLES)


def load_sleeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sleep table with the latest version of each record, flattening sleep need and stages."""
    return _load_raw_table(spark, data_dir, SLEEPS)


def load_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw recovery table with the latest recovery for each cycle, flattened."""
    return _load_raw_table(spark, data_dir, RECOVERIES)


def load_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw workout table with the latest version of each workout, flattening heart-rate zones."""
    return _load_raw_table(spark, data_dir, WORKOUTS)


def load_body_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each account's latest body measurement; `is_latest` flags the one in the default single-row table."""
    warehouse = Warehouse.in_scratch(spark)
    pages_df = Landing(spark, data_dir).table("api_pages")
    for per_account in (False, True):
        ingest_pages(warehouse, pages_df, [BODY.name], body_per_account=per_account)
    singleton_df = warehouse.table(BODY.table).read().select("account_id", "id")
    return (
        warehouse.table(BODY_PER_ACCOUNT.table)
        .read()
        .join(singleton_df, "account_id", "left")
        .selectExpr(
            "account_id",
            *typed_columns(BODY_PER_ACCOUNT),
            "updated_at",
            "id IS NOT NULL AS is_latest",
        )
    )
