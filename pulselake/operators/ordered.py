"""Running aggregates and row numbers that scale to groups of any size.

A window partitioned by user sends all of that user's rows to one task, and a shared account can
hold a third of a table. To avoid that skew, these operators split each group into ordered slices
and carry one summary row from slice to slice.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.storage.scratch import Scratch


class Running(NamedTuple):
    """An aggregate of `value` that can also merge its own partial results: `F.sum`, `F.max` or `F.min`.

    Summing 1 numbers the rows. The max of a struct that starts with the sort columns gives the previous row.
    """

    combine: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    before: Mapping[str, Running] | None = None,
    after: Mapping[str, Running] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding (`before`) or following (`after`) rows in each row's group.

    The current row is excluded, and an aggregate over no rows is null. `slice_by` must be non-decreasing
    in `order`; a timestamp truncated to the hour is typical. It does not affect the result, but limits
    a task's share of a group to one slice's rows, or one row per slice.
    """
    aggs_by_direction = [
        (F.asc_nulls_first, before or {}),
        (F.desc_nulls_first, after or {}),
    ]
    aggregates = {
        name: agg for _, aggs in aggs_by_direction for name, agg in aggs.items()
    }

    def build_window_exprs(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            name: agg.combine(name).over(window.orderBy(direction(order_col)))
            for direction, aggs in aggs_by_direction
            for name, agg in aggs.items()
        }

    values = {name: agg.value for name, agg in aggregates.items()}
    sliced = df.withColumns({"_slice": slice_by, "_order": F.struct(*order), **values})
    # A carry row aggregates the other slices. Its `_order` is null, so it sorts first in its slice in both directions.
    carry_rows = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(*[agg.combine(name).alias(name) for name, agg in aggregates.items()])
        .withColumns(build_window_exprs(group_cols, "_slice"))
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(build_window_exprs([*group_cols, "_slice"], "_order"))
        .filter("_order IS NOT NULL")
        .drop("_slice", "_order")
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], name: str, scratch: Scratch, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, sorted by `order`, which must have no ties.

    The rows are range-partitioned, and only one count per partition is collected to the driver.
    """
    sorted_df = scratch.keep(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min(name), F.count("*")).collect()
    )
    offsets, next_number = [], start
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [next_number - min_id]
        next_number += row_count
    partition_offsets = F.from_json(F.lit(str(offsets)), "ARRAY<BIGINT>")
    return sorted_df.withColumn(
        name, F.col(name) + F.get(partition_offsets, "_range")
    ).drop("_range")
