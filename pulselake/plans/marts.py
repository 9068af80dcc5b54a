"""Build, incrementally update and validate the marts."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pulselake.functions.times import utc_now
from pulselake.models.marts import MARTS, Mart
from pulselake.operators import checks
from pulselake.operators.frames import union_labelled
from pulselake.operators.incremental import MarkPolicy
from pulselake.operators.key_set import KeySet
from pulselake.plans.check_counts import aggregate_check_counts, update_check_counts
from pulselake.session import run_concurrently
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Warehouse


class ChecksFailed(Exception):
    """Raised when mart checks fail. Writes are not rolled back; `failures` holds the failing report rows."""

    def __init__(self, failures: Sequence[Row]):
        super().__init__(
            "; ".join(
                f"{f.mart}.{f.column_name} {f.check_name}: {f.failures}"
                for f in failures
            )
        )
        self.failures = failures


def build_staging_view(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Build a mart's staging view from its raw table."""
    return mart.stage(warehouse.table(mart.source.table).read())


def register_views(warehouse: Warehouse) -> None:
    """Register the current warehouse state as SQL temporary views, such as `marts_vitals` and `staging_sleeps`."""
    for name in warehouse.table_names():
        warehouse.read(name).createOrReplaceTempView(name.replace(".", "_"))
    for mart in MARTS:
        build_staging_view(warehouse, mart).createOrReplaceTempView(mart.view_name)


def update_mart(
    warehouse: Warehouse,
    mart: Mart,
    run_time: datetime | None = None,
    policy: MarkPolicy = MarkPolicy(),
    rebuild: bool = False,
    raw: DataFrame | None = None,
    stamp: Mapping[str, object] | None = None,
) -> None:
    """Build a mart on the first run; on later runs, upsert the rows newer than its watermark.

    New model columns are added to the mart's schema, and removed ones are retained. A run that
    needs the full staging view also registers it as a temporary view.

    Args:
        run_time: Timestamp assigned to undated vitals. Defaults to the current time.
        policy: Determines how the watermark is computed.
        rebuild: Overwrite the whole mart, which also picks up late-arriving rows and drops deleted ones.
        raw: Current records to use in place of the stored raw table.
        stamp: Constant columns to add to the rows written by this run.
    """
    table = warehouse.table(mart.table)
    source = warehouse.table(mart.source.table)
    run_time = run_time or utc_now()

    def build_rows(staged: DataFrame, for_time_filter: bool = False) -> DataFrame:
        df = mart.rows(staged, run_time, for_time_filter)
        return (
            df.withColumns({name: F.lit(value) for name, value in stamp.items()})
            if stamp
            else df
        )

    def build_all_rows() -> DataFrame:
        staged = mart.stage(source.read() if raw is None else raw)
        staged.createOrReplaceTempView(mart.view_name)
        return build_rows(staged)

    def read_raw_partitions(days: Sequence[str]) -> DataFrame:
        undated_partitions = (
            source.partitions().difference(source.days())
            if mart.undated_at_run_time
            else ()
        )
        return source.read([*days, *undated_partitions])

    if rebuild or not table.exists():
        undated_count = (
            source.count_undated()
            if raw is None and not mart.undated_at_run_time
            else 0
        )
        table.replace(build_all_rows(), undated_count)
    elif policy.per is not None:
        filter_new_rows = partial(
            policy.new_rows, stored=table.read(), time_column=mart.time_column
        )
        # Identify new rows from three narrow columns first, to avoid shuffling most other rows' payloads.
        candidates = build_all_rows() if raw is None else build_rows(mart.stage(raw))
        new_keys = (
            filter_new_rows(candidates).select(mart.key, mart.time_column).persist()
        )
        try:
            if raw is None:
                target_partitions = table.partitions_for(new_keys)
                days = [
                    day
                    for day in source.days()
                    if any(
                        day[: len(partition)] == partition[: len(day)]
                        for partition in target_partitions
                    )
                ]
                candidates = build_rows(mart.stage(read_raw_partitions(days)))
            prefiltered, _ = KeySet(new_keys, [mart.key]).split(candidates)
            with Scratch(warehouse.spark) as scratch:
                table.merge(scratch.keep(filter_new_rows(prefiltered)))
        finally:
            new_keys.unpersist()
    else:
        # The global watermark is in the mart's latest date partition, so earlier raw partitions can be pruned.
        watermark = policy.shared_mark(table.read(table.days()[-1:]), mart.time_column)
        raw = read_raw_partitions(source.days(since=watermark)) if raw is None else raw
        table.merge(
            build_rows(mart.stage(raw), for_time_filter=True).filter(
                F.col(mart.time_column) > F.lit(watermark)
            )
        )


def update_marts(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    marts: Sequence[Mart] = MARTS,
    policy: MarkPolicy = MarkPolicy(),
    rebuild: bool = False,
) -> None:
    """Update the marts concurrently; they do not depend on each other."""
    run_time = run_time or utc_now()
    run_concurrently(
        warehouse.spark,
        [
            partial(update_mart, warehouse, mart, run_time, policy, rebuild)
            for mart in marts
        ],
    )


def build_check_report(mart_dfs: Mapping[Mart, DataFrame]) -> DataFrame:
    """Return one row per mart and declared check, with the number of failing rows or keys."""
    reports = {
        mart.name: checks.check_table(df, mart.key, [mart.key, *mart.not_null])
        for mart, df in mart_dfs.items()
    }
    return union_labelled(reports, "mart")


def check_marts(warehouse: Warehouse, marts: Sequence[Mart] = MARTS) -> list[Row]:
    """Run all data quality checks on the marts, then return the report or raise `ChecksFailed` if any failed.

    The report covers every row, but only partitions that changed since the last check are revalidated.
    """
    report = aggregate_check_counts(update_check_counts(warehouse, marts)).collect()
    if failures := [check for check in report if not check.passed]:
        raise ChecksFailed(failures)
    return report


def find_failing_rows(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Return the rows that violate a mart's not-null checks."""
    return checks.find_null_violations(
        warehouse.table(mart.table).read(), [mart.key, *mart.not_null]
    )


def find_failing_keys(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Return the duplicate keys that violate a mart's uniqueness check."""
    return checks.find_duplicate_keys(warehouse.table(mart.table).read(), mart.key)
