"""Fetch records from the paginated API and load them directly into the raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import in_window, utc_now
from pulselake.operators.frames import union_all, union_labelled
from pulselake.operators.lookup import lookup_join
from pulselake.operators.ordered import Running, with_running_aggregates
from pulselake.plans.activity import store_records
from pulselake.plans.load import load_routed, stage_batch
from pulselake.session import run_concurrently
from pulselake.sources.paging import FetchResult, PageQuery, PageSource, follow_cursors
from pulselake.sources.resource import Resource, arrival, route_feed
from pulselake.sources.wearable import (
    COLLECTION_NAMES,
    CYCLES,
    INTERVAL_RESOURCES,
    RECOVERIES,
    get_resources_by_name,
)
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Warehouse

_ACCOUNT_RESOURCE_KEY = ["account_id", "resource"]
_PAGES_PER_SLICE = 10_000

# Later daily runs do not backfill an account's missed day, so each failure is logged with its requested window.
FAILED_FETCHES = TableSpec(
    "meta.failed_fetches",
    columns="""batch_no INT, fetch_id BIGINT, account_id BIGINT, resource STRING, pages BIGINT, outcome STRING,
        cause STRING, since TIMESTAMP, until TIMESTAMP, logged_at TIMESTAMP""",
    day_of="logged_at",
    grain="month",
)


@dataclass(frozen=True)
class FetchRun:
    """Reports produced by a fetch run.

    Attributes:
        resources: One load log row per resource.
        accounts: Fetch, record and stored row counts, plus a `status`, per `account_id` and `resource`.
        failed_fetches: Incomplete fetches with their `outcome` and `cause`.
        deleted: `rows_deleted` by a daily refresh per `account_id` and `resource`, including reinserted rows.
        delivered: `accounts` without `rows_stored`, which requires scanning the raw tables.
    """

    resources: DataFrame
    accounts: DataFrame
    failed_fetches: DataFrame
    deleted: DataFrame
    delivered: DataFrame


def fetch_and_load(
    warehouse: Warehouse,
    source: PageSource,
    resources: Sequence[str] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    daily_refresh: bool = False,
    run_time: datetime | None = None,
) -> FetchRun:
    """Query `source` for a time window and upsert the records reachable through each fetch's cursors.

    An incomplete fetch still loads its partial results, does not affect others, and is logged in `FAILED_FETCHES`.
    Keeps the latest record per key, ordered by the arrival of its fetch's first response, then by cursor order.

    Args:
        daily_refresh: Request the UTC day before `run_time` instead of the window, and replace that day for each
            account and collection whose fetch of it completed. Other fetches delete nothing.
        run_time: Defaults to the current time.
    """
    selected = get_resources_by_name(resources)
    query = (
        PageQuery.previous_day(run_time or utc_now())
        if daily_refresh
        else PageQuery(since, until)
    )
    pages = source(query).filter(
        F.col("resource").isin([resource.name for resource in selected])
    )
    fetch_result = follow_cursors(pages)
    report_scratch = Scratch(warehouse.spark)
    fetches = report_scratch.keep(
        fetch_result.walks.join(get_first_responses(fetch_result.responses), "fetch_id")
    )
    routed = route_feed(_build_feed(fetch_result, fetches), selected)

    refreshes = fetches.filter(
        F.expr("daily_refresh AND outcome = 'complete'")
        & F.col("resource").isin(COLLECTION_NAMES)
    )
    refreshes = (
        refreshes.filter(F.lit(daily_refresh))
        .groupBy(*_ACCOUNT_RESOURCE_KEY)
        .agg(F.max("batch_no").alias("batch_no"))
    )
    refresh_markers = (
        refreshes.withColumn("day", F.lit(query.since.date()))
        if daily_refresh
        else None
    )
    deleted_counts = _count_replaced_rows(warehouse, refreshes, query)
    failures = _get_failed_fetches(fetches, fetch_result.responses)
    audit_columns = {
        "since": F.lit(query.since),
        "until": F.lit(query.until),
        "logged_at": F.lit(utc_now()),
    }
    log_failures = partial(
        warehouse.table(FAILED_FETCHES).append, failures.withColumns(audit_columns)
    )

    def load_batch() -> list[DataFrame]:
        """Load the batch and count records per account from the staged data to avoid reparsing for the report."""
        with Scratch(warehouse.spark) as scratch:
            batch = stage_batch(routed, selected, scratch)
            store = partial(store_records, marks=refresh_markers)
            upsert = partial(
                load_routed, warehouse, batch, selected, store=store, is_staged=True
            )
            return run_concurrently(
                warehouse.spark,
                [
                    upsert,
                    partial(report_scratch.keep, _summarise_deliveries(fetches, batch)),
                ],
            )

    (report, summary), _ = run_concurrently(warehouse.spark, [load_batch, log_failures])
    return FetchRun(
        report,
        _build_account_report(warehouse, selected, fetches, summary),
        failures,
        deleted_counts,
        summary,
    )


def failed_fetches(warehouse: Warehouse, batch_no: int) -> DataFrame:
    """Return the logged failures for a batch, which identify the accounts and resources to retry."""
    return warehouse.table(FAILED_FETCHES).read().filter(F.col("batch_no") == batch_no)


def get_first_responses(pages: DataFrame) -> DataFrame:
    """Return fetch-level metadata from the first response of each `fetch_id`."""
    first_response = F.min(
        F.struct("batch_no", "page_id", *_ACCOUNT_RESOURCE_KEY, "daily_refresh")
    ).alias("first")
    return pages.groupBy("fetch_id").agg(first_response).select("fetch_id", "first.*")


def count_stored_rows_per_fetch(
    warehouse: Warehouse, resources: Sequence[Resource], fetches: DataFrame
) -> DataFrame:
    """Add `rows_stored` to fetches from `get_first_responses`, dropping those with no currently stored rows."""
    arrivals = {
        resource.name: warehouse.table(resource.table).read().select("arrival.*")
        for resource in resources
    }
    # This lower bound lets Spark use file statistics to skip files containing only earlier batches.
    recent = union_labelled(arrivals, "resource").filter(
        F.col("batch_no") >= fetches.agg(F.min("batch_no")).scalar()
    )
    grouped = recent.groupBy("resource", "batch_no", F.col("seq").alias("page_id"))
    return fetches.join(
        grouped.agg(F.count("*").alias("rows_stored")),
        ["resource", "batch_no", "page_id"],
    )


def _build_feed(fetch_result: FetchResult, fetches: DataFrame) -> DataFrame:
    """Build the feed, deriving each record's `arrival` from its fetch's first response and its offset in the fetch."""
    offset_aggs = {"earlier": Running(F.sum, F.col("records"))}
    pages = with_running_aggregates(
        fetch_result.pages,
        ["fetch_id"],
        ["page_no"],
        F.expr(f"page_no div {_PAGES_PER_SLICE}"),
        offset_aggs,
    )
    pages = lookup_join(
        pages,
        fetches.select("fetch_id", "batch_no", "page_id", *_ACCOUNT_RESOURCE_KEY),
        ["fetch_id"],
    )
    return (
        fetch_result.records.drop(*_ACCOUNT_RESOURCE_KEY)
        .join(pages, ["fetch_id", "page_no"])
        .select(
            "resource",
            arrival("page_id", "int(zeroifnull(earlier) + position)"),
            F.col("fetched_at").alias("received_at"),
            "raw",
            F.lit(None).cast("string").alias("reason"),
            F.lit(True).alias("is_record"),
            "account_id",
        )
    )


def _count_replaced_rows(
    warehouse: Warehouse, refreshes: DataFrame, query: PageQuery
) -> DataFrame:
    """Count the existing rows that the completed `refreshes` replace, per account and resource."""

    def read_refresh_day(resource: Resource) -> DataFrame:
        table = warehouse.table(resource.table)
        days = table.days(query.since, query.until) if query.daily_refresh else ()
        return table.read(days).filter(
            in_window(F.col("start"), query.since, query.until)
        )

    stored = {resource: read_refresh_day(resource) for resource in INTERVAL_RESOURCES}
    stored[RECOVERIES] = warehouse.table(RECOVERIES.table).matching(
        stored[CYCLES].selectExpr("id AS cycle_id")
    )
    arrivals = {
        resource.name: df.select("account_id", "arrival")
        for resource, df in stored.items()
    }
    replaced = lookup_join(
        union_labelled(arrivals, "resource"), refreshes, _ACCOUNT_RESOURCE_KEY
    ).filter("arrival.batch_no < batch_no")
    return replaced.groupBy(*_ACCOUNT_RESOURCE_KEY).agg(
        F.count("*").alias("rows_deleted")
    )


def _summarise_deliveries(fetches: DataFrame, routed: DataFrame) -> DataFrame:
    counts = union_all(
        [
            fetches.selectExpr(
                *_ACCOUNT_RESOURCE_KEY,
                "1 AS fetches",
                "int(outcome <> 'complete') AS failed_fetches",
            ),
            routed.selectExpr(
                *_ACCOUNT_RESOURCE_KEY,
                "1 AS records_fetched",
                "int(reason IS NULL) AS records_loaded",
            ),
        ]
    )
    totals = counts.groupBy(*_ACCOUNT_RESOURCE_KEY).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns[2:]]
    )
    has_errors = (F.col("failed_fetches") > 0) | (
        F.col("records_loaded") < F.col("records_fetched")
    )
    return totals.withColumn("status", F.when(has_errors, "error").otherwise("success"))


def _build_account_report(
    warehouse: Warehouse,
    resources: Sequence[Resource],
    fetches: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    stored_counts = (
        count_stored_rows_per_fetch(warehouse, resources, fetches)
        .groupBy(*_ACCOUNT_RESOURCE_KEY)
        .agg(F.sum("rows_stored").alias("stored"))
    )
    accounts = lookup_join(summary, stored_counts, _ACCOUNT_RESOURCE_KEY)
    return accounts.selectExpr(
        "* EXCEPT (status, stored)", "zeroifnull(stored) AS rows_stored", "status"
    )


def _get_failed_fetches(fetches: DataFrame, responses: DataFrame) -> DataFrame:
    bad_pages = responses.filter("reason IS NOT NULL")
    latest_errors = bad_pages.groupBy("fetch_id").agg(
        F.expr("max_by(reason, struct(batch_no, page_id)) AS problem")
    )
    cause_expr = "if(outcome = 'loop', 'a cursor came back', coalesce(problem, 'a cursor got no answer')) AS cause"
    failed = fetches.filter("outcome <> 'complete'").join(
        latest_errors, "fetch_id", "left"
    )
    return failed.selectExpr(
        "batch_no", "fetch_id", *_ACCOUNT_RESOURCE_KEY, "pages", "outcome", cause_expr
    )
