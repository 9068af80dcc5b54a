"""Store the marts' data quality results per partition, so that a daily run checks only what it changed."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.models.marts import Mart
from pulselake.operators.checks import check_table, find_duplicate_keys
from pulselake.operators.frames import union_labelled
from pulselake.session import run_concurrently
from pulselake.storage.layout import TableSpec
from pulselake.storage.warehouse import Table, Warehouse

# If a key does not determine its day, duplicates can span partitions. Those failures are counted under this name.
ALL_PARTITIONS = "*"


def get_counts_table_spec(mart: Mart) -> TableSpec:
    """Return the table spec for a mart's counts per partition and check.

    `version` is a hash of the check definitions and the folders that were checked.
    """
    columns = """partition STRING, version STRING, column_name STRING, check_name STRING,
        rows_checked BIGINT, failures BIGINT"""
    return TableSpec(f"check_counts.{mart.name}", columns=columns)


def update_check_counts(warehouse: Warehouse, marts: Sequence[Mart]) -> DataFrame:
    """Check the partitions that have changed since they were last counted, and return the marts' counts.

    Changes are detected from a partition's folders, so it does not matter which job made them.
    A mart whose declared checks have changed is checked in full.
    """
    counts = run_concurrently(
        warehouse.spark,
        [partial(_update_mart_counts, warehouse, mart) for mart in marts],
    )
    return union_labelled({mart.name: df for mart, df in zip(marts, counts)}, "mart")


def aggregate_check_counts(counts: DataFrame) -> DataFrame:
    """Sum the partition counts into one row per mart and check, equivalent to checking the whole mart."""
    sums = [F.sum(name).alias(name) for name in ("rows_checked", "failures")]
    return (
        counts.groupBy("mart", "column_name", "check_name")
        .agg(*sums)
        .withColumn("passed", F.col("failures") == 0)
    )


def _update_mart_counts(warehouse: Warehouse, mart: Mart) -> DataFrame:
    table = warehouse.table(mart.table)
    counts_table = warehouse.table(get_counts_table_spec(mart))
    versions = {
        partition: _digest(mart, folders)
        for partition, folders in table.folders().items()
    }
    versions[ALL_PARTITIONS] = _digest(mart, versions.values())
    stored = counts_table.read()
    previous_counts = (
        stored.filter("check_name = 'unique'").collect()
        if counts_table.partitions()
        else []
    )
    stale_partitions = [
        row.partition
        for row in previous_counts
        if versions.get(row.partition) != row.version
    ]
    if not (
        changed := dict(
            versions.items() - {(row.partition, row.version) for row in previous_counts}
        )
    ):
        return stored

    # If there were no duplicate keys before, any new duplicate must have a row in a changed partition.
    full_scan = changed == versions or any(row.failures for row in previous_counts)
    new_counts = _compute_partition_counts(table, mart, changed, full_scan)
    counts_table.replace(
        stored.filter(~F.col("partition").isin(stale_partitions)).unionByName(
            new_counts
        )
    )
    return counts_table.read()


def _compute_partition_counts(
    table: Table, mart: Mart, changed: Mapping[str, str], full_scan: bool
) -> DataFrame:
    df = table.read(changed)
    not_null = [mart.key, *mart.not_null]
    counts = check_table(
        df.withColumn("partition", table.partition(df)),
        mart.key,
        not_null,
        by=["partition"],
    )
    # Add zero-count rows so that every check has a result even if the mart is empty.
    checks = [*[(name, "not_null") for name in not_null], (mart.key, "unique")]
    zero_rows = ", ".join(
        f"('{ALL_PARTITIONS}', '{column}', '{check}', 0L, 0L, true)"
        for column, check in checks
    )
    counts = counts.union(table.spark.sql(f"VALUES {zero_rows}")).drop("passed")
    if not table.spec.key_fixes_partition:
        duplicate_count = find_duplicate_keys(
            table.read() if full_scan else table.matching(df), mart.key
        ).count()
        failures = f"CASE WHEN check_name <> 'unique' THEN failures WHEN partition = '{ALL_PARTITIONS}' THEN {duplicate_count}L END"
        counts = counts.withColumn("failures", F.zeroifnull(F.expr(failures)))
    version_by_partition = F.from_json(
        F.lit(json.dumps(changed)), "MAP<STRING, STRING>"
    )
    return counts.withColumn("version", version_by_partition[F.col("partition")])


def _digest(mart: Mart, names: Iterable[str]) -> str:
    return sha256(
        " ".join([mart.key, *mart.not_null, *sorted(names)]).encode()
    ).hexdigest()[:16]
