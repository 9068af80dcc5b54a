"""Shared loader for all sources: validate, quarantine, upsert and report."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.payloads import serialize_payload
from pulselake.functions.text import surrogate_key
from pulselake.functions.times import utc_now
from pulselake.operators.merge import upsert_latest
from pulselake.session import run_concurrently
from pulselake.sources.resource import Resource, route_feed, select_resource_rows
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Warehouse

# `target` is the row's intended destination. `arrival` is stored as JSON because its type varies by source.
QUARANTINE = TableSpec(
    "meta.quarantine",
    key=("reject_id",),
    columns="""reject_id STRING, target STRING, resource STRING, arrival STRING, received_at TIMESTAMP,
        account_id BIGINT, is_record BOOLEAN, reason STRING, raw STRING""",
    day_of="received_at",
    key_fixes_day=True,
    grain="month",
)
# `refreshed_batch` is the landed batch applied by a daily refresh; it is null for other loads and after a reset.
LOAD_LOG = TableSpec(
    "meta.load_log",
    columns="""load_id STRING, resource STRING, records_fetched BIGINT, records_loaded BIGINT, bad_pages BIGINT,
        status STRING, error STRING, started_at TIMESTAMP, finished_at TIMESTAMP, refreshed_batch INT""",
    day_of="started_at",
    grain="month",
)


def load_feed(
    warehouse: Warehouse, feed: DataFrame, resources: Sequence[Resource]
) -> DataFrame:
    """Upsert a feed into the raw tables of `resources` and return the load log rows for this load.

    Invalid records are quarantined without blocking other records or resources.
    """
    return load_routed(warehouse, route_feed(feed, resources), resources)


def upsert_each(warehouse: Warehouse, deliveries: Mapping[Resource, DataFrame]) -> None:
    """Upsert each resource's flattened records into its raw table."""
    upserts = [
        partial(upsert_latest, warehouse.table(r.table), df, r.summed)
        for r, df in deliveries.items()
    ]
    run_concurrently(warehouse.spark, upserts)


def load_routed(
    warehouse: Warehouse,
    routed: DataFrame,
    resources: Sequence[Resource],
    select: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    store: Callable[[Warehouse, Mapping[Resource, DataFrame]], None] = upsert_each,
    refreshed_batch: int | None = None,
    is_staged: bool = False,
) -> DataFrame:
    """Load a feed that is already routed. See `load_feed`.

    Args:
        select: Selects the rows to load. Runs after parsing and staging, so it can scan the batch repeatedly.
        store: Writes the valid records to their tables.
        refreshed_batch: The landed batch number to log as applied.
        is_staged: Whether `routed` comes from `stage_batch`, e.g. because the caller also reads it.
    """
    spark = warehouse.spark
    started_at = utc_now()
    load_id = uuid4().hex
    log = warehouse.table(LOAD_LOG)
    with Scratch(spark) as scratch:
        batch = select(routed if is_staged else stage_batch(routed, resources, scratch))
        valid = batch.filter("NOT _rejected")
        rejects = batch.filter("_rejected")
        records = {
            resource: resource.accepted(select_resource_rows(valid, resource))
            for resource in resources
        }
        run_concurrently(
            spark,
            [
                partial(store, warehouse, records),
                partial(quarantine, warehouse, rejects),
            ],
        )

        audit_values = dict(
            load_id=load_id,
            started_at=started_at,
            finished_at=utc_now(),
            refreshed_batch=refreshed_batch,
        )
        log.append(
            summarise_load(batch, resources).withColumns(
                {name: F.lit(value) for name, value in audit_values.items()}
            )
        )
    return (
        log.read(log.days(since=started_at))
        .filter(F.col("load_id") == load_id)
        .drop("load_id")
    )


def get_finished_loads(warehouse: Warehouse) -> dict[str, set[int]]:
    """Map each resource to the batch numbers applied by a daily refresh since its last reset."""
    log = warehouse.table(LOAD_LOG)
    applied = log.read().groupBy("resource").agg(F.collect_set("refreshed_batch"))
    return (
        {resource: set(batch_numbers) for resource, batch_numbers in applied.collect()}
        if log.partitions()
        else {}
    )


def mark_loads_unfinished(warehouse: Warehouse, resources: Sequence[Resource]) -> None:
    """Mark all loads of these resources as unfinished by clearing `refreshed_batch`. Other columns are unchanged."""
    log = warehouse.table(LOAD_LOG)
    names = [resource.name for resource in resources]
    if any(map(get_finished_loads(warehouse).get, names)):
        retained_batch = F.when(
            ~F.col("resource").isin(names), F.col("refreshed_batch")
        )
        log.replace(log.read().withColumn("refreshed_batch", retained_batch))


def stage_batch(
    routed: DataFrame, resources: Sequence[Resource], scratch: Scratch
) -> DataFrame:
    """Materialise the batch so payloads are parsed once and all input is read before any table changes.

    Adds `_rejected`. Multi-resource batches are also partitioned by it, so rejects can be read without a full scan.
    """
    flagged = routed.withColumn("_rejected", F.isnotnull("reason"))
    return scratch.keep(
        flagged, partition_by=["target", "_rejected"] if len(resources) > 1 else []
    )


def quarantine(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append rows with a rejection `reason`, including payloads, to the quarantine table. Replays are idempotent."""
    optional_columns = [
        name for name in ("account_id", "is_record") if name in deliveries.columns
    ]
    rejects = deliveries.filter("reason IS NOT NULL").select(
        "target",
        "resource",
        serialize_payload("arrival").alias("arrival"),
        "received_at",
        "reason",
        "raw",
        *optional_columns,
    )
    reject_id = surrogate_key(
        *map(F.col, ("target", "resource", "arrival", "raw")),
        F.unix_micros("received_at"),
    )
    table = warehouse.table(QUARANTINE)
    rejects = rejects.withColumn("reject_id", reject_id)
    if partitions := table.partitions_for(rejects):
        table.append(
            rejects.join(
                table.read(partitions).select("reject_id"), "reject_id", "anti"
            )
        )


def summarise_load(routed: DataFrame, resources: Sequence[Resource]) -> DataFrame:
    """Return the counts, status and first rejection reason per resource, including resources with no rows."""
    expected_names = [
        resource.name for resource in resources if not resource.takes_whole_feed
    ]
    placeholders = routed.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(expected_names).cast("array<string>")).alias("resource")
    )
    return (
        routed.select("resource", "is_record", "reason", "arrival")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("resource")
        .agg(
            F.expr("count_if(is_record) AS records_fetched"),
            F.expr("count_if(is_record AND reason IS NULL) AS records_loaded"),
            F.expr("count_if(NOT is_record) AS bad_pages"),
            F.expr(
                "min_by(reason, arrival) FILTER (WHERE is_record AND reason IS NOT NULL) AS error"
            ),
        )
        .withColumn("status", F.expr("if(error IS NULL, 'success', 'error')"))
    )
