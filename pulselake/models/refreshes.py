"""Detect activity records withdrawn (soft-deleted) by daily refreshes, regardless of load order.

A refresh marker records that a batch contains the service's full snapshot of one resource, account and day.
Applying batches in order would delete a record if and only if a batch after its latest delivery has a marker
covering it. This rule is set-based, so it can be evaluated at any time from three inputs:

    latest versions  the latest delivery for each key, including withdrawn records
    refresh markers  resource, account, day and batch
    cycle history    each cycle's day in each batch, since a recovery takes its day from its cycle
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import utc_day
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import last_per_key
from pulselake.sources.resource import ARRIVAL_TYPE, Resource
from pulselake.sources.wearable import CYCLES, RECOVERIES
from pulselake.storage.layout import TableSpec

REFRESH_MARKS = TableSpec(
    "meta.refresh_marks",
    key=("account_id", "resource", "day", "batch_no"),
    columns="resource STRING, account_id BIGINT, day DATE, batch_no INT",
    day_of="day",
    key_fixes_day=True,
)
CYCLE_HISTORY = TableSpec(
    "meta.cycle_history",
    key=("cycle_id",),
    columns=f"cycle_id BIGINT, account_id BIGINT, day DATE, arrival {ARRIVAL_TYPE}",
    day_of="day",
    grain="month",
)


def withdrawn_table(resource: Resource) -> TableSpec:
    """Return the table spec for a resource's withdrawn records, with the same schema as its raw table."""
    return replace(
        resource.table,
        name=f"wearable_withdrawn.{resource.name}",
        day_of="updated_at",
        grain="month",
    )


def cycle_history(cycles_df: DataFrame) -> DataFrame:
    """Deduplicate flattened deliveries to the latest per cycle and batch, in the `CYCLE_HISTORY` schema."""
    history_df = cycles_df.select(
        F.col("id").alias("cycle_id"),
        "account_id",
        utc_day("start").alias("day"),
        "arrival",
    )
    return last_per_key(history_df, ["cycle_id", "arrival.batch_no"])


def flag_withdrawn_intervals(
    versions_df: DataFrame, resource: Resource, marks: DataFrame
) -> DataFrame:
    """Add `withdrawn` to cycles, sleeps or workouts: true if a later batch refreshed their account and start day."""
    joined_df = _with_refresh_batches(
        versions_df.withColumn("day", utc_day("start")), resource, marks
    )
    is_withdrawn = F.expr(
        "coalesce(array_max(marking_loads) > arrival.batch_no, false)"
    )
    return joined_df.withColumn("withdrawn", is_withdrawn).drop("day", "marking_loads")


def flag_withdrawn_recoveries(
    versions_df: DataFrame, history_df: DataFrame, marks: DataFrame
) -> DataFrame:
    """Add `withdrawn`: true if a later batch refreshed the account and the cycle's day as of that batch."""
    validity_ranges_df = _build_cycle_validity_ranges(history_df, marks).hint("merge")
    joined_df = versions_df.selectExpr(
        "cycle_id", "account_id", "arrival.batch_no"
    ).join(validity_ranges_df, "cycle_id")
    is_withdrawn = "exists(marking_loads, load -> load > greatest(batch_no, came) AND (went IS NULL OR load <= went))"
    withdrawn_df = (
        _with_refresh_batches(joined_df, RECOVERIES, marks)
        .filter(is_withdrawn)
        .selectExpr("cycle_id", "true AS withdrawn")
    )
    return versions_df.join(withdrawn_df.distinct(), "cycle_id", "left").fillna(
        False, ["withdrawn"]
    )


def _build_cycle_validity_ranges(history_df: DataFrame, marks: DataFrame) -> DataFrame:
    """Return each cycle version's `day` and the batches that loaded it (`came`) and replaced or withdrew it (`went`)."""
    versions_df = last_per_key(
        history_df.withColumn("came", F.col("arrival.batch_no")), ["cycle_id", "came"]
    )
    versions_df = versions_df.withColumn(
        "replaced", F.lead("came").over(Window.partitionBy("cycle_id").orderBy("came"))
    )
    valid_to_expr = (
        "least(replaced, array_min(filter(marking_loads, load -> load > came))) AS went"
    )
    return _with_refresh_batches(versions_df, CYCLES, marks).selectExpr(
        "cycle_id", "day", "came", valid_to_expr
    )


def _with_refresh_batches(
    df: DataFrame, resource: Resource, marks: DataFrame
) -> DataFrame:
    grouped_marks = marks.filter(F.col("resource") == resource.name).groupBy(
        "account_id", "day"
    )
    return lookup_join(
        df,
        grouped_marks.agg(F.collect_set("batch_no").alias("marking_loads")),
        ["account_id", "day"],
    )
