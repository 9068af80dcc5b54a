"""Temporal joins that avoid a cross join within each group.

Each one unions both inputs in time order and computes a running aggregate, so the cost is linear
in the number of rows, however many of them belong to one group.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import to_micros
from pulselake.operators.lookup import lookup_join
from pulselake.operators.ordered import Running, with_running_aggregates

# A slice spans 2**32 microseconds, or about 72 minutes.
_SLICE_BITS = 32
# Each interval uses the coarsest grid (cells of 1, 8, 64, ... microseconds) whose cell size is at most its length.
_GRID_STEP_BITS = 3
_MAX_TIMESTAMP = 2**62


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    by: str,
    probe_time: str,
    event_order: Sequence[str],
) -> DataFrame:
    """Add a `match` struct with the group's latest event at or before each probe's time, or null if there is none.

    `event_order` starts with the event timestamp column; its other columns break ties.
    """
    event_time = event_order[0]
    other_cols = [name for name in events.columns if name not in (by, *event_order)]
    event_rows = events.dropna(subset=[by, event_time]).select(
        by,
        F.unix_micros(event_time).alias("_at"),
        F.struct(*event_order, *other_cols).alias("match"),
    )
    probe_rows = probes.withColumn("_at", F.unix_micros(probe_time))
    return _aggregate_as_of(probe_rows, event_rows, [by], {"match": F.max}).drop("_at")


def covering_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    by: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add a `match` struct with the group's latest-starting interval containing each point, or null if there is none.

    Intervals are half-open, [start, end), and a null end is unbounded. Ties are broken by the greatest
    values of the interval's other columns. `points` must not contain duplicate rows.

    Each interval is split on a grid with cells no wider than itself, so that each segment touches an edge
    of its cell. A segment that touches the right edge covers the cell's points from its start on, and one that
    touches the left edge covers those before its end. Each case is a running max, the second in reversed time.
    """
    other_cols = [
        name for name in intervals.columns if name not in (by, start_col, end_col)
    ]
    ranges = (
        intervals.select(
            by,
            F.unix_micros(start_col).alias("_first"),
            F.coalesce(F.unix_micros(end_col) - 1, F.lit(_MAX_TIMESTAMP)).alias(
                "_last"
            ),
            F.struct(start_col, *other_cols).alias("match"),
        )
        .filter(F.col(by).isNotNull() & F.expr("_first <= _last"))
        .withColumn("_bits", F.expr("length(bin(_last - _first + 1)) - 1"))
        .withColumn("_grid", F.expr(f"_bits - _bits % {_GRID_STEP_BITS}"))
    )
    segments = (
        ranges.selectExpr(
            "*",
            "explode(sequence(shiftright(_first, _grid), shiftright(_last, _grid))) AS _cell",
        )
        .selectExpr("*", "_cell = shiftright(_last, _grid) AS _mirrored")
        .select(
            by,
            "_grid",
            "_cell",
            "_mirrored",
            F.expr("if(_mirrored, -_last, _first) AS _at"),
            "match",
        )
    )
    grids = ranges.groupBy(by).agg(F.collect_set("_grid").alias("_grids"))
    probe_rows = (
        lookup_join(points, grids, [by])
        .select(
            *points.columns,
            F.unix_micros(time_col).alias("_time"),
            F.explode_outer("_grids").alias("_grid"),
        )
        .selectExpr(
            "*",
            "shiftright(_time, _grid) AS _cell",
            "explode(array(false, true)) AS _mirrored",
        )
        .selectExpr("*", "if(_mirrored, -_time, _time) AS _at")
    )
    matches = _aggregate_as_of(
        probe_rows, segments, [by, "_grid", "_cell", "_mirrored"], {"match": F.max}
    )
    return matches.groupBy(*points.columns).agg(F.max("match").alias("match"))


def with_trailing_sums(
    probes: DataFrame,
    events: DataFrame,
    by: str,
    time_col: str,
    duration: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums over the group's events in the window [probe time - `duration`, probe time).

    Both DataFrames must have the `by` and `time_col` columns, and `probes` must not contain duplicate
    rows. A sum over no values is null.

    With time split into blocks of length `duration`, a window is the head of one block plus the tail of
    the previous one. Adding the two avoids the floating-point cancellation of subtracting running totals.
    """
    width = to_micros(duration)
    timestamp = F.unix_micros(time_col)
    block = timestamp - F.pmod(timestamp, F.lit(width))

    def stack_positions(
        head_block: Column, head_at: Column, tail_block: Column, tail_at: Column
    ) -> Column:
        stacked = F.stack(
            F.lit(2),
            F.lit(False),
            head_block,
            head_at,
            F.lit(True),
            tail_block,
            tail_at,
        )
        return stacked.alias("_mirrored", "_block", "_at")

    event_rows = events.dropna(subset=[by, time_col]).select(
        by,
        stack_positions(block, timestamp, block, -timestamp),
        *[value.alias(name) for name, value in sums.items()],
    )
    probe_rows = probes.select(
        "*", stack_positions(block, timestamp - 1, block - width, width - timestamp)
    )
    partial_sums = _aggregate_as_of(
        probe_rows, event_rows, [by, "_block", "_mirrored"], dict.fromkeys(sums, F.sum)
    )
    return partial_sums.groupBy(*probes.columns).agg(
        *[F.sum(name).alias(name) for name in sums]
    )


def _aggregate_as_of(
    probes: DataFrame, events: DataFrame, group_cols: Sequence[str], agg_funcs: Mapping
) -> DataFrame:
    """For each probe, aggregate the events in its group whose `_at` is at or before the probe's."""
    # Probes with a null timestamp never match. Hash them into separate groups so they do not skew a single slice.
    null_salt = F.expr("CASE WHEN _at IS NULL THEN xxhash64(*) END")
    tagged_probes = probes.withColumns({"_asks": F.lit(True), "_alone": null_salt})
    aggregated = with_running_aggregates(
        tagged_probes.unionByName(events, allowMissingColumns=True),
        [*group_cols, "_alone"],
        order=["_at", "_asks"],
        slice_by=F.shiftright("_at", _SLICE_BITS),
        before={
            name: Running(agg_func, F.col(name)) for name, agg_func in agg_funcs.items()
        },
    )
    return aggregated.filter("_asks").drop("_asks", "_alone")
