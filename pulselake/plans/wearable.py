"""Load wearable API responses into the raw tables."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import in_window, parse_instant, utc_now
from pulselake.operators.frames import union_all
from pulselake.operators.lookup import lookup_join
from pulselake.plans.activity import store_records
from pulselake.plans.load import get_finished_loads, load_routed, quarantine
from pulselake.sources.pages import refreshed_days, scan_pages
from pulselake.sources.paging import PageQuery, PageSource, follow_cursors
from pulselake.sources.resource import Resource, route_feed
from pulselake.sources.wearable import (
    BODY,
    BODY_PER_ACCOUNT,
    CYCLES,
    INTERVAL_RESOURCES,
    RECOVERIES,
    RESOURCES,
    get_resources_by_name,
)
from pulselake.storage.warehouse import Warehouse


def ingest_pages(
    warehouse: Warehouse,
    pages: DataFrame | PageSource,
    resources: Sequence[str] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    daily_refresh: bool = False,
    run_time: datetime | None = None,
    body_per_account: bool = False,
    batches: Collection[int] | None = None,
) -> DataFrame:
    """Upsert records from valid pages into the raw tables and return a per-resource load report.

    Batches may arrive out of order: an older batch never overwrites a newer version or restores a record
    deleted by a later refresh.

    Args:
        pages: Landed responses, or a source to query for the time window.
        resources: Names of the resources to load. Defaults to all six.
        since: Load only records that start at or after this time. Profile and body ignore the window.
        until: Load only records that start before this time.
        daily_refresh: Replace the previous UTC day, overriding `since` and `until`. Stored
            records for that day that the API no longer returns are deleted. Landed pages are
            applied and reported batch by batch, skipping finished batches. An incomplete
            fetch from a source deletes nothing.
        run_time: Reference time for querying a page source for the previous day. Defaults to the current time.
        body_per_account: Keep one body measurement per account instead of one overall.
        batches: Apply only these batch numbers, even if they are already finished.
    """
    selected = [
        BODY_PER_ACCOUNT if body_per_account and resource is BODY else resource
        for resource in get_resources_by_name(resources)
    ]
    run_time = run_time or utc_now()
    is_landed = isinstance(pages, DataFrame)
    if not is_landed:
        pages = pages(
            PageQuery.previous_day(run_time)
            if daily_refresh
            else PageQuery(since, until)
        )
    if batches is not None:
        pages = pages.filter(F.col("batch_no").isin(list(batches)))
    # The refresh day comes from `fetched_at` for landed pages, and from `run_time` for a source, whenever it responds.
    if daily_refresh and is_landed:
        pages = pages.withColumn(
            "asked_at", F.when(F.col("daily_refresh"), F.col("fetched_at"))
        )
        return _apply_pending_loads(
            warehouse,
            pages,
            selected,
            get_finished_loads(warehouse) if batches is None else {},
        )
    if daily_refresh:
        completed = follow_cursors(pages).walks.filter("outcome = 'complete'")
        pages = lookup_join(
            pages,
            completed.select("fetch_id", F.lit(run_time).alias("asked_at")),
            ["fetch_id"],
        )
        return _apply_pending_loads(warehouse, pages, selected, {})
    if since is None and until is None:
        return load_routed(
            warehouse, route_pages(pages, selected), selected, store=store_records
        )
    required = (
        list(dict.fromkeys([*selected, CYCLES])) if RECOVERIES in selected else selected
    )
    window_filter = partial(
        records_in_window, resources=selected, since=since, until=until
    )
    return load_routed(
        warehouse, route_pages(pages, required), selected, window_filter, store_records
    )


def route_pages(pages: DataFrame, resources: Sequence[Resource]) -> DataFrame:
    """Extract the records from `pages` and route them to their resources."""
    return route_feed(scan_pages(pages, resources), resources)


def records_in_window(
    routed: DataFrame,
    resources: Sequence[Resource],
    since: datetime | None,
    until: datetime | None,
) -> DataFrame:
    """Filter rows of `resources` by start time. Recoveries use their cycle's start, so the feed must include cycles."""
    interval_names = [
        resource.name
        for resource in INTERVAL_RESOURCES
        if f"{resource.name}_record" in routed.columns
    ]
    start = F.coalesce(
        *[f"{name}_record.start" for name in interval_names], F.lit(None).cast("string")
    )
    filtered = routed.filter(
        ~F.col("is_record")
        | ~F.col("target").isin(interval_names)
        | in_window(parse_instant(start), since, until)
    )
    non_recoveries = filtered.filter(
        F.col("target").isin([r.name for r in resources if r is not RECOVERIES])
    )
    if RECOVERIES not in resources:
        return non_recoveries
    cycles = filtered.filter((F.col("target") == CYCLES.name) & F.isnull("reason"))
    cycle_keys = cycles.selectExpr(
        "cycles_record.id AS _cycle", "true AS _passes"
    ).distinct()
    recoveries = routed.filter(F.col("target") == RECOVERIES.name)
    joined = lookup_join(
        recoveries.withColumn("_cycle", F.col("recoveries_record.cycle_id")),
        cycle_keys,
        ["_cycle"],
    )
    return non_recoveries.unionByName(
        joined.filter("_passes OR NOT is_record").drop("_cycle", "_passes")
    )


def write_feed(warehouse: Warehouse, pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the records from all pages to a new directory, partitioned by resource, and return them.

    Each record has a `record_key` and, if invalid, a rejection `reason`. Invalid records and bad
    pages are also quarantined.
    """
    key_exprs = [
        f"lower(string({r.name}_record.{r.key[0]}))" for r in RESOURCES if r is not BODY
    ]
    feed = route_pages(pages, RESOURCES).withColumn(
        "record_key", F.expr(f"coalesce({', '.join(key_exprs)})")
    )
    feed = feed.drop(*[f"{resource.name}_record" for resource in RESOURCES])
    feed.write.partitionBy("resource").parquet(output_dir)
    written = warehouse.spark.read.schema(feed.schema).parquet(output_dir)
    quarantine(warehouse, written)
    return written.filter("is_record")


def _apply_pending_loads(
    warehouse: Warehouse,
    pages: DataFrame,
    resources: Sequence[Resource],
    finished_batches: Mapping[str, set[int]],
) -> DataFrame:
    """Apply each pending batch and reapply the latest finished one, since more of its pages may have landed."""
    skipped_batches = {
        resource: sorted(finished_batches.get(resource.name, ()))[:-1]
        for resource in resources
    }
    reports = []
    for batch_no, refresh_page_count in sorted(
        pages.groupBy("batch_no").agg(F.count("asked_at")).collect()
    ):
        if pending := [
            resource
            for resource in resources
            if batch_no not in skipped_batches[resource]
        ]:
            batch = pages.filter(
                (F.col("batch_no") == batch_no)
                & F.col("resource").isin([r.name for r in pending])
            )
            store = partial(
                store_records,
                marks=refreshed_days(batch) if refresh_page_count else None,
                batch_no=batch_no,
            )
            reports.append(
                load_routed(
                    warehouse,
                    route_pages(batch, pending),
                    pending,
                    store=store,
                    refreshed_batch=batch_no,
                )
            )
    return union_all(
        reports
        or [load_routed(warehouse, route_pages(pages.limit(0), resources), resources)]
    )
