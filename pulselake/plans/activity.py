"""Store cycles, sleeps, recoveries and workouts so that the result is independent of load order.

Each key's latest version is stored either in its raw table or, if a refresh has withdrawn it, in a separate
table of withdrawn records. A load merges its records into both and re-evaluates the affected keys. A late load
therefore neither overwrites a newer version nor restores a deleted record, but can restore a recovery that was
deleted only because that load was missing. A load interrupted between any two writes is safe to rerun.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.models.refreshes import (
    CYCLE_HISTORY,
    REFRESH_MARKS,
    cycle_history,
    flag_withdrawn_intervals,
    flag_withdrawn_recoveries,
    withdrawn_table,
)
from pulselake.operators.frames import union_all
from pulselake.operators.key_set import KeySet
from pulselake.operators.merge import to_versions, merge_versions, upsert_latest
from pulselake.session import run_concurrently
from pulselake.sources.resource import Resource
from pulselake.sources.wearable import (
    COLLECTIONS,
    CYCLES,
    INTERVAL_RESOURCES,
    RECOVERIES,
)
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Warehouse

# All state stored for the activity records outside their raw tables.
REFRESH_STATE_TABLES: tuple[TableSpec, ...] = (
    REFRESH_MARKS,
    CYCLE_HISTORY,
    *map(withdrawn_table, COLLECTIONS),
)


def store_records(
    warehouse: Warehouse,
    deliveries: Mapping[Resource, DataFrame],
    marks: DataFrame | None = None,
    batch_no: int | None = None,
) -> None:
    """Upsert each resource's flattened records, and withdraw those covered by `marks` or the stored refresh marks.

    If `deliveries` is one complete load, pass its `batch_no` to avoid scanning it several times.
    """
    with Scratch(warehouse.spark) as scratch:
        _LoadWriter(warehouse, deliveries, marks, batch_no, scratch).apply()


def read_withdrawn_records(warehouse: Warehouse, resource: Resource) -> DataFrame:
    """Return the latest version of each record in a collection that has since been deleted at the source."""
    return warehouse.table(withdrawn_table(resource)).read()


def purge_cycle_history(warehouse: Warehouse, cycles: DataFrame) -> None:
    """Clear the refresh state of cycles that are about to be deleted, so later refreshes treat them as never loaded."""
    for spec in (withdrawn_table(RECOVERIES), CYCLE_HISTORY):
        warehouse.table(spec).delete(cycles.selectExpr("id AS cycle_id"))


class _LoadWriter:
    """Writes one load. Each write takes the load's marks and cycles from the input, so all can run concurrently."""

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries: Mapping[Resource, DataFrame],
        marks: DataFrame | None,
        batch_no: int | None,
        scratch: Scratch,
    ):
        self._warehouse = warehouse
        self._deliveries = deliveries
        self._batch_no = batch_no
        self._scratch = scratch
        self._stored_marks = warehouse.table(REFRESH_MARKS)
        self._history = warehouse.table(CYCLE_HISTORY)
        self._marks = (
            self._stored_marks.read(()) if marks is None else scratch.keep(marks)
        )
        self._marked_days = (
            set() if marks is None else self._stored_marks.partitions_for(self._marks)
        )
        self._cycles = (
            cycle_history(deliveries[CYCLES])
            if CYCLES in deliveries
            else self._history.read(())
        )

    def apply(self) -> None:
        writes = {
            resource: partial(self._upsert, resource) for resource in self._deliveries
        }
        if self._marked_days or self._stored_marks.partitions():
            if interval_resources := writes.keys() & INTERVAL_RESOURCES:
                marks = self._marks.unionByName(self._later_marks())
                writes |= {
                    resource: partial(self._store_intervals, resource, marks)
                    for resource in interval_resources
                }
            if writes.keys() & {CYCLES, RECOVERIES}:
                writes[RECOVERIES] = self._store_recoveries
        if self._marked_days:
            writes[REFRESH_MARKS] = partial(
                self._stored_marks.merge, self._marks, partitions=self._marked_days
            )
        if CYCLES in writes:
            writes[CYCLE_HISTORY] = self._extend_history
        run_concurrently(self._warehouse.spark, writes.values())

    def _upsert(self, resource: Resource) -> None:
        upsert_latest(self._warehouse.table(resource.table), self._deliveries[resource])

    def _extend_history(self) -> None:
        """Append the cycle versions that are not yet in the history.

        Only a replayed load finds its own rows there, so file statistics skip the files of all other loads.
        """
        if self._batch_no is None:
            existing = self._history.matching(self._delivered_cycle_ids(CYCLES))
        else:
            existing = self._history.read().filter(
                F.col("arrival.batch_no") == self._batch_no
            )
        self._history.append(
            self._cycles.join(existing.hint("merge"), ["cycle_id", "arrival"], "anti")
        )

    def _delivered_cycle_ids(self, resource: Resource) -> DataFrame:
        """Return the keys of the incoming cycles or recoveries as `cycle_id`."""
        return self._deliveries[resource].select(
            F.col(resource.key[0]).alias("cycle_id")
        )

    def _later_marks(self) -> DataFrame:
        """Return the stored refresh marks from later batches, which may cover this load's records.

        Unless the load is late, file statistics skip all stored marks.
        """
        if not self._stored_marks.partitions():
            return self._stored_marks.read()
        if (min_batch_no := self._batch_no) is None:
            batch_numbers = union_all(
                df.select("arrival.batch_no") for df in self._deliveries.values()
            )
            min_batch_no = batch_numbers.agg(F.min("batch_no")).first()[0]
        return self._stored_marks.read().filter(F.col("batch_no") > F.lit(min_batch_no))

    def _store_intervals(self, resource: Resource, marks: DataFrame) -> None:
        """Upsert interval records and withdraw those covered by `marks`.

        Stored rows have already been checked against the stored marks, and a withdrawn version stays withdrawn.
        """
        table = self._warehouse.table(resource.table)
        keys = KeySet(self._deliveries[resource], resource.key)
        partitions = table.partitions_holding(keys) | self._marked_days
        stored, *unchanged = table.read_split(partitions - self._marked_days, keys)
        versions = self._last_versions(
            resource, keys, stored.unionByName(table.read(self._marked_days))
        )
        flagged = flag_withdrawn_intervals(versions, resource, marks)
        flagged = flagged.withColumn(
            "withdrawn", F.expr("withdrawn OR set_aside <=> arrival")
        )
        self._settle(resource, partitions, flagged, *unchanged)

    def _store_recoveries(self) -> None:
        """Upsert recoveries and re-evaluate which are withdrawn.

        A recovery is re-evaluated if it or its cycle is in this load, or if any version of that cycle
        fell on a refreshed day.
        """
        days = sorted(self._marked_days)
        months = [
            name
            for name in self._history.partitions()
            if any(day.startswith(name) for day in days)
        ]
        refreshed = self._history.read(months).filter(
            F.col("day").isin([F.lit(day).cast("date") for day in days])
        )
        incoming_ids = [
            self._delivered_cycle_ids(r)
            for r in (CYCLES, RECOVERIES)
            if r in self._deliveries
        ]
        # Materialise both: the keys are looked up in three tables, and their history is used twice.
        cycle_ids = self._scratch.keep(
            union_all([refreshed.select("cycle_id"), *incoming_ids]).distinct()
        )
        keys = KeySet(cycle_ids, RECOVERIES.key)
        history = self._scratch.keep(
            self._history.matching(keys).unionByName(self._cycles)
        )
        table = self._warehouse.table(RECOVERIES.table)
        find_partitions = partial(table.partitions_holding, keys)
        partitions, marks = run_concurrently(
            self._warehouse.spark, [find_partitions, partial(self._marks_on, history)]
        )
        stored, *unchanged = table.read_split(partitions, keys)
        flagged = flag_withdrawn_recoveries(
            self._last_versions(RECOVERIES, keys, stored), history, marks
        )
        self._settle(RECOVERIES, partitions, flagged, *unchanged)

    def _marks_on(self, history: DataFrame) -> DataFrame:
        """Return this load's refresh marks plus the stored marks for the days in `history`."""
        if not self._stored_marks.partitions():
            return self._marks
        days = self._stored_marks.partitions_for(
            history.select("day").to(self._marks.schema)
        )
        return self._marks.unionByName(self._stored_marks.read(days))

    def _last_versions(
        self, resource: Resource, keys: KeySet, stored: DataFrame
    ) -> DataFrame:
        """Return the latest version per key across `stored`, incoming records and withdrawn records matching `keys`.

        `set_aside` is the arrival of a key's withdrawn version.
        """
        withdrawn = self._warehouse.table(withdrawn_table(resource)).matching(keys)
        versions = [stored, withdrawn.withColumn("set_aside", F.col("arrival"))]
        if resource in self._deliveries:
            versions.append(to_versions(self._deliveries[resource]))
        return merge_versions(
            union_all(versions), resource.key, {"set_aside": F.max("set_aside")}
        )

    def _settle(
        self,
        resource: Resource,
        partitions: set[str],
        flagged: DataFrame,
        *unchanged: DataFrame,
    ) -> None:
        """Write each version to the raw or withdrawn table according to its `withdrawn` flag.

        A version is written to its new table before it is removed from the old one, so a failure cannot lose it.
        """
        table = self._warehouse.table(resource.table)
        withdrawn = self._warehouse.table(withdrawn_table(resource))
        flagged = self._scratch.keep(flagged)
        is_restored = "NOT withdrawn AND set_aside IS NOT NULL"
        # A merge scans its input several times, so materialise the few versions entering or leaving `withdrawn`.
        changes = self._scratch.keep(
            flagged.filter("withdrawn OR set_aside IS NOT NULL")
        )
        any_withdrawn, any_restored = changes.selectExpr(
            "any(withdrawn)", f"any({is_restored})"
        ).first()
        if any_withdrawn:
            withdrawn.merge(changes.filter("withdrawn").drop("withdrawn", "set_aside"))
        table.rewrite(
            partitions,
            flagged.filter("NOT withdrawn").drop("withdrawn", "set_aside"),
            *unchanged,
        )
        if any_restored:
            withdrawn.delete(changes.filter(is_restored))
