"""Queries that run individual pipeline steps on the landing tables to inspect their output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.models import canonical, identity, staging
from pulselake.models.marts import LAB_RESULTS, MARTS, SLEEP_SESSIONS
from pulselake.operators import checks, incremental, merge
from pulselake.operators.frames import union_labelled
from pulselake.plans import documents, maintenance
from pulselake.plans.catalog import CatalogWarehouse
from pulselake.plans.identity import import_identities
from pulselake.plans.load import stage_batch, summarise_load
from pulselake.plans.marts import update_mart
from pulselake.plans.wearable import records_in_window, route_pages
from pulselake.queries import RUN_TIME, SINCE, UNTIL
from pulselake.queries.labs import report_result_lines
from pulselake.queries.shared import (
    compute_mart_rows,
    build_identity_table,
    typed_columns,
)
from pulselake.sources import reports
from pulselake.sources.fhir import OBSERVATIONS, PATIENTS
from pulselake.sources.landing import Landing
from pulselake.sources.pages import scan_pages
from pulselake.sources.resource import Resource
from pulselake.sources.wearable import (
    BODY,
    BODY_PER_ACCOUNT,
    CYCLES,
    PROFILE,
    RECOVERIES,
    RESOURCES,
    SLEEPS,
    WORKOUTS,
)
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Warehouse

_PAGE_POSITION_COLUMNS = ("arrival.seq AS page_id", "arrival.position")
_LINE_KEY = ("file_id", "page_no", "line_no")
_VITAL_COLUMNS = (
    "arrival.seq",
    "raw_source_id",
    "type",
    "source_user_id",
    "recorded_at",
    "value_num",
    "unit",
)


def resource_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target raw table for each record in the API pages."""
    routed_df = route_pages(
        Landing(spark, data_dir).table("api_pages"), RESOURCES
    ).filter("is_record")
    table_name = F.coalesce(
        *[F.when(F.col("target") == r.name, r.table_name) for r in RESOURCES]
    )
    return routed_df.withColumn("table_name", table_name).selectExpr(
        *_PAGE_POSITION_COLUMNS, "resource", "table_name"
    )


def time_window_filter(
    spark: SparkSession, data_dir: str, since: datetime = SINCE, until: datetime = UNTIL
) -> DataFrame:
    """Return the records that pass a load's time window filter."""
    routed_df = route_pages(
        Landing(spark, data_dir).table("api_pages"), RESOURCES
    ).drop("raw")
    filtered_df = records_in_window(
        stage_batch(routed_df, RESOURCES, Scratch(spark)), RESOURCES, since, until
    )
    return filtered_df.filter("is_record").selectExpr(
        *_PAGE_POSITION_COLUMNS, "resource"
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-resource load summary for the API pages without loading them."""
    return summarise_load(
        route_pages(Landing(spark, data_dir).table("api_pages"), RESOURCES), RESOURCES
    )


def _flatten_pages(spark: SparkSession, data_dir: str, resource: Resource) -> DataFrame:
    feed_df = scan_pages(Landing(spark, data_dir).table("api_pages"), [resource])
    return resource.accepted(resource.decode(feed_df)).selectExpr(
        *_PAGE_POSITION_COLUMNS, *typed_columns(resource)
    )


def flatten_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid profile responses into typed columns, including superseded versions."""
    return _flatten_pages(spark, data_dir, PROFILE)


def flatten_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten body measurement responses into typed columns, including superseded versions."""
    return _flatten_pages(spark, data_dir, BODY_PER_ACCOUNT)


def flatten_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid cycle records into typed columns, including superseded versions."""
    return _flatten_pages(spark, data_dir, CYCLES)


def flatten_sleeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid sleep records into typed columns, including superseded versions."""
    return _flatten_pages(spark, data_dir, SLEEPS)


def flatten_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid recovery records into typed columns, including superseded versions."""
    return _flatten_pages(spark, data_dir, RECOVERIES)


def flatten_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid workout records into typed columns, including superseded versions."""
    return _flatten_pages(spark, data_dir, WORKOUTS)


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid patient entries with their IDs, including superseded versions."""
    return (
        Landing(spark, data_dir).deliveries(PATIENTS).select("arrival.seq", "id", "raw")
    )


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid observations into typed columns, including superseded versions."""
    return (
        Landing(spark, data_dir)
        .deliveries(OBSERVATIONS)
        .select("arrival.seq", *typed_columns(OBSERVATIONS))
    )


def declared_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import known identities, bootstrap the warehouse, and read the identity table by its catalog name."""
    landing = Landing(spark, data_dir)
    warehouse = CatalogWarehouse.in_scratch(spark)
    import_identities(warehouse, landing.table("known_identities"))
    maintenance.bootstrap(warehouse)
    return warehouse.read(identity.IDENTITIES.name).select(
        *landing.table("known_identities").columns
    )


def _upsert_per_load(
    spark: SparkSession, data_dir: str, resource: Resource
) -> DataFrame:
    table = Warehouse.in_scratch(spark).table(resource.table)
    for load in Landing(spark, data_dir).loads_of(resource):
        merge.upsert_latest(table, load.deliveries(resource))
    return table.read()


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cycles once per load and return their latest values with first and last arrival timestamps."""
    cycles_df = _upsert_per_load(spark, data_dir, CYCLES)
    return cycles_df.select(
        "id", "user_id", "score_state", "cycle_strain", "created_at", "updated_at"
    )


def upsert_singleton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-row body measurement table after one upsert per load."""
    return _upsert_per_load(spark, data_dir, BODY).select(
        *typed_columns(BODY_PER_ACCOUNT), "updated_at"
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first version of each cycle after one insert-only merge per load."""
    table = Warehouse.in_scratch(spark).table(
        TableSpec("audit.first_cycles", CYCLES.key)
    )
    for load in Landing(spark, data_dir).loads_of(CYCLES):
        merge.insert_if_absent(
            table,
            load.deliveries(CYCLES).select(
                "id", "score_state", "cycle_strain", "arrival"
            ),
        )
    return table.read().selectExpr("* EXCEPT (arrival)", "arrival.seq")


def recovery_cascade_delete(
    spark: SparkSession, data_dir: str, since: datetime = SINCE, until: datetime = UNTIL
) -> DataFrame:
    """Return the recoveries that would be cascade-deleted with the cycles in a time window."""
    landing = Landing(spark, data_dir)
    to_delete_df = maintenance.recoveries_of_window(
        landing.current(RECOVERIES), landing.current(CYCLES), since, until
    )
    return to_delete_df.select("cycle_id", "user_id")


def stage_sleeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view from the latest version of each sleep record."""
    return staging.stage_sleeps(Landing(spark, data_dir).current(SLEEPS)).drop("raw")


def stage_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view from the latest version of each recovery record."""
    return staging.stage_recoveries(Landing(spark, data_dir).current(RECOVERIES)).drop(
        "raw"
    )


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view from the latest version of each observation."""
    return staging.stage_observations(
        Landing(spark, data_dir).current(OBSERVATIONS)
    ).drop("raw")


def vitals_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the recovery staging view to one row per measured vital, with its unit."""
    return staging.unpivot_vitals(stage_recoveries(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fully built mart's high-water mark for its next incremental update."""
    landing = Landing(spark, data_dir)
    marks_by_mart = {
        mart.name: incremental.get_high_water_mark(
            compute_mart_rows(landing, mart), mart.time_column
        )
        for mart in MARTS
    }
    return union_labelled(marks_by_mart, "mart")


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sleep records newer than the high-water mark of a sleep mart built from the first load."""
    landing = Landing(spark, data_dir)
    existing_df = compute_mart_rows(landing.loads_of(SLEEPS)[0], SLEEP_SESSIONS)
    new_df = incremental.MarkPolicy().new_rows(
        compute_mart_rows(landing, SLEEP_SESSIONS),
        existing_df,
        SLEEP_SESSIONS.time_column,
    )
    return new_df.select("sleep_id", "user_id", "start_time")


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lab mart from the first load, then merge incrementally; `run` records which run wrote each row."""
    warehouse = Warehouse.in_scratch(spark)
    landing = Landing(spark, data_dir)
    for run_no, source in enumerate(
        [landing.loads_of(OBSERVATIONS)[0], landing], start=1
    ):
        update_mart(
            warehouse,
            LAB_RESULTS,
            raw=source.current(OBSERVATIONS),
            stamp={"run": run_no},
        )
    return warehouse.table(LAB_RESULTS.table).read()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row key and column name of each not-null violation in the marts."""
    landing = Landing(spark, data_dir)
    violations_by_mart = {
        mart.name: checks.find_null_violations(
            compute_mart_rows(landing, mart), [mart.key, *mart.not_null]
        ).selectExpr(f"{mart.key} AS mart_key", "explode(null_columns) AS column_name")
        for mart in MARTS
    }
    return union_labelled(violations_by_mart, "mart")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each mart with their counts."""
    landing = Landing(spark, data_dir)
    duplicates_by_mart = {
        mart.name: checks.find_duplicate_keys(
            compute_mart_rows(landing, mart), mart.key
        ).toDF("mart_key", "occurrences")
        for mart in MARTS
    }
    return union_labelled(duplicates_by_mart, "mart")


def identity_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register workout users and return each workout with its internal user ID."""
    landing = Landing(spark, data_dir)
    workouts_df = identity.with_source_user(landing.current(WORKOUTS), WORKOUTS.owner)
    enriched_df = identity.attach_identity(
        workouts_df, build_identity_table(landing, [WORKOUTS])
    )
    return enriched_df.selectExpr(
        "id AS workout_id", "source_user_id", "internal_user_id"
    )


def canonical_respiratory_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the respiratory rate from each received sleep record as a candidate canonical vital."""
    return canonical.respiratory_vitals(
        Landing(spark, data_dir).decoded(SLEEPS)
    ).select(*_VITAL_COLUMNS)


def canonical_recovery_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid candidate canonical vitals from each received recovery record."""
    candidates_df = canonical.recovery_vitals(
        Landing(spark, data_dir).decoded(RECOVERIES)
    )
    return candidates_df.filter("reason IS NULL").select(*_VITAL_COLUMNS)


def canonical_vitals_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of valid candidate vitals from sleeps and recoveries, before deduplication."""
    landing = Landing(spark, data_dir)
    candidates_df = canonical.VITALS.offers(
        {resource: landing.decoded(resource) for resource in (SLEEPS, RECOVERIES)}
    )
    return candidates_df.filter("reason IS NULL").select("resource", *_VITAL_COLUMNS)


def report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result line's value cell with its parsed value, unit and abnormal flag."""
    values_df = reports.with_values(report_result_lines(spark, data_dir))
    return values_df.select(
        *_LINE_KEY, "value_cell", "value_num", "value_text", "unit", "abnormal_flag"
    )


def report_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result line's reference range cell with its parsed bounds."""
    ranges_df = reports.with_ranges(report_result_lines(spark, data_dir))
    return ranges_df.select(*_LINE_KEY, "range_cell", "reference_low", "reference_high")


def mark_parsed(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each stored document's `parsed_at` after one ingestion run, or null if parsing failed."""
    warehouse = Warehouse.in_scratch(spark)
    documents.ingest_documents(
        warehouse, Landing(spark, data_dir).uploads(), run_time=run_time
    )
    return documents.read_documents(warehouse).select("sha256", "parsed_at")
