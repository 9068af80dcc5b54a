"""Deduplicate incoming records by key and merge them into stored tables.

"First" and "last" always refer to the `arrival` column, a struct that the source provides. Row
order never matters, so any task can be retried and any load replayed. Every operator here reduces
a key's records before the shuffle, so a heavily duplicated key does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.schemas import column_list
from pulselake.operators.key_set import KeySet
from pulselake.storage.warehouse import Table


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key in `order`, with a 1-based row number in `place`.

    Spark applies the limit within each input partition before it shuffles.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ("arrival",)
) -> DataFrame:
    """Deduplicate by key, keeping the last row in `order`."""
    return top_n_per_key(df, key, [F.desc(name) for name in order], 1).drop("place")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ("arrival",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`."""
    return top_n_per_key(df, key, [F.asc(name) for name in order], 1).drop("place")


def get_latest_versions(
    deliveries: DataFrame, key: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record per key, replacing `received_at` with `created_at` and `updated_at`."""
    return merge_versions(
        to_versions(deliveries), key, {name: F.sum(name) for name in summed}
    )


def upsert_latest(
    table: Table, deliveries: DataFrame, summed: Sequence[str] = ()
) -> None:
    """Upsert records into `table` with last-write-wins semantics.

    A key's last arrival overwrites every value, nulls included, and its first sets `created_at`, so loads
    may run in any order. Only the partitions that contain the batch's keys are read and rewritten,
    and if they are large, their other rows are copied without a shuffle.

    Args:
        summed: Columns whose values are added to the stored ones, if the batch has the later arrival.
    """
    key = list(table.spec.key)
    batch_keys = KeySet(deliveries, table.spec.search_key)
    partitions = table.partitions_holding(batch_keys)
    if not partitions:
        table.append(get_latest_versions(deliveries, key, summed))
        return

    batch = (
        get_latest_versions(deliveries, key, summed)
        if summed
        else to_versions(deliveries)
    )
    stored, *unchanged = table.read_split(partitions, batch_keys)
    combined = batch.unionByName(
        stored.withColumn("_stored", F.lit(True)), allowMissingColumns=True
    )
    is_stale = "max(arrival) = max(arrival) FILTER (WHERE _stored)"
    sums = {
        name: F.expr(f"if({is_stale}, sum({name}) FILTER (WHERE _stored), sum({name}))")
        for name in summed
    }
    table.rewrite(
        partitions, merge_versions(combined, key, sums).drop("_stored"), *unchanged
    )


def to_versions(deliveries: DataFrame) -> DataFrame:
    """Convert incoming records to the stored schema, treating each as the only version of its key."""
    return deliveries.selectExpr(
        "* EXCEPT (received_at)",
        "received_at AS updated_at",
        "arrival AS first_arrival",
        "received_at AS created_at",
    )


def merge_versions(
    versions: DataFrame, key: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Return each key's latest version, with creation metadata from its first and `aggregates` over all versions."""
    creation_cols = ("first_arrival", "created_at")
    update_cols = column_list(
        name
        for name in versions.columns
        if name not in (*key, *aggregates, *creation_cols)
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.expr(f"max_by(struct({update_cols}), arrival) AS _last"),
            F.min(F.struct(*creation_cols)).alias("_first"),
            *[agg.alias(name) for name, agg in aggregates.items()],
        )
        .select(*key, *aggregates, "_last.*", "_first.*")
    )


def get_new_rows(
    table: Table, deliveries: DataFrame, order: Sequence[str] = ("arrival",)
) -> DataFrame:
    """Return the first record for each key that is not yet in the table. Only the table's key columns are read."""
    key = list(table.spec.key)
    deduplicated = first_per_key(deliveries, key, order)
    if not table.partitions():
        return deduplicated
    return deduplicated.join(
        table.matching(deliveries).select(*key).hint("merge"), key, "anti"
    )


def insert_if_absent(
    table: Table, deliveries: DataFrame, order: Sequence[str] = ("arrival",)
) -> None:
    """Insert new keys only (first write wins). Stored rows never change, so replays are idempotent."""
    table.append(get_new_rows(table, deliveries, order))
