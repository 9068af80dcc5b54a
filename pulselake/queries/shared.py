"""Views and warehouse setup helpers shared across queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from pulselake.models.identity import IDENTITIES
from pulselake.models.marts import Mart
from pulselake.operators.frames import union_labelled
from pulselake.operators.merge import first_per_key
from pulselake.plans import documents
from pulselake.plans.canonical import extract_all_user_references
from pulselake.plans.identity import import_identities, register_users
from pulselake.queries import RUN_TIME
from pulselake.sources import reports
from pulselake.sources.documents import decode_documents
from pulselake.sources.landing import Landing
from pulselake.sources.resource import Resource
from pulselake.sources.wearable import (
    COLLECTIONS,
    CYCLES,
    INTERVAL_RESOURCES,
    RECOVERIES,
    SLEEPS,
    WORKOUTS,
)
from pulselake.storage.warehouse import Warehouse

_MAIN_SCORE_COLUMNS = {
    CYCLES: "cycle_strain",
    SLEEPS: "sleep_performance_percentage",
    RECOVERIES: "recovery_score_value",
    WORKOUTS: "workout_strain",
}


def read_raw_records(
    warehouse: Warehouse, resources: Sequence[Resource], *columns: str
) -> DataFrame:
    """Union the resources' raw tables and select `resource`, `record_key` and the requested common columns."""
    dfs_by_resource = {
        resource.name: warehouse.table(resource.table)
        .read()
        .selectExpr(
            f"string({resource.key[0]}) AS record_key",
            "user_id",
            f"timestamp({'start' if resource in INTERVAL_RESOURCES else 'NULL'}) AS start_time",
            f"string({'score_state' if resource in COLLECTIONS else 'NULL'}) AS score_state",
            f"double({_MAIN_SCORE_COLUMNS.get(resource, 'NULL')}) AS main_score",
            "arrival.seq AS page_id",
            "created_at",
            "updated_at",
        )
        for resource in resources
    }
    return union_labelled(dfs_by_resource, "resource").select(
        "resource", "record_key", *columns
    )


def typed_columns(resource: Resource) -> list[str]:
    """Return a resource's output select expressions, omitting internal fields and replacing `score` with a flag."""
    output_exprs = {
        "start": "start AS start_time",
        "end": "end AS end_time",
        "score": "score IS NOT NULL AS has_score",
    }
    internal_fields = ("account_id", "measured_at", "code_text", "emails")
    return [
        output_exprs.get(field.name, field.name)
        for field in resource.fields
        if field.name not in internal_fields
    ]


def deduplicate_documents(landing: Landing) -> DataFrame:
    """Deduplicate uploads by content hash, keeping the earliest, without writing to the warehouse."""
    return first_per_key(landing.uploads(), ["sha256"]).selectExpr(
        "*", "arrival.batch_no"
    )


def parse_report_observations(landing: Landing, dated: bool = False) -> DataFrame:
    """Parse all reports into the raw observations that ingestion would write."""
    result_lines_df = reports.extract_result_lines(
        decode_documents(deduplicate_documents(landing))
    )
    return documents.build_raw_observations(result_lines_df, RUN_TIME, dated)


def compute_mart_rows(
    landing: Landing, mart: Mart, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute the rows of a full mart build without writing to the warehouse."""
    return mart.rows(mart.stage(landing.current(mart.source)), run_time)


def create_seeded_warehouse(landing: Landing) -> Warehouse:
    """Create a scratch warehouse and seed its identity table from the `known_identities` landing table."""
    warehouse = Warehouse.in_scratch(landing.spark)
    import_identities(warehouse, landing.table("known_identities"))
    return warehouse


def build_identity_table(landing: Landing, resources: Sequence[Resource]) -> DataFrame:
    """Register every user referenced by the resources and return the identity table."""
    warehouse = create_seeded_warehouse(landing)
    register_users(
        warehouse,
        extract_all_user_references(
            {resource: landing.decoded(resource) for resource in resources}
        ),
    )
    return warehouse.table(IDENTITIES).read()
