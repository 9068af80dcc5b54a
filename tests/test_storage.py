"""Tests for warehouse tables and scratch directories."""

import re
from dataclasses import replace
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from pulselake.operators.merge import upsert_latest
from pulselake.sources.wearable import CYCLES
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch, scratch_folder
from pulselake.storage.warehouse import Warehouse
from tests.builders import at, deliveries, make_delivery, final_plan, make_df, values

COLUMNS = "k INT, v STRING"


@pytest.fixture
def table(spark, warehouse):
    seeded_table = warehouse.table(TableSpec("layer.things", ("k",), COLUMNS))
    seeded_table.append(
        make_df(spark, COLUMNS, [(1, "a"), (2, "b"), (2, "c"), (None, "n")])
    )
    return seeded_table


def test_merge_replaces_all_matching_rows_and_keeps_source_duplicates(spark, table):
    table.merge(make_df(spark, COLUMNS, [(2, "x"), (3, "y"), (3, "z"), (None, "m")]))
    assert values(table.read()) == [
        (None, "m"),
        (None, "n"),
        (1, "a"),
        (2, "x"),
        (3, "y"),
        (3, "z"),
    ]


def test_deleted_key_can_be_reinserted(spark, table):
    table.delete(make_df(spark, "k INT", [(1,), (2,), (9,)]))
    assert values(table.read()) == [(None, "n")]
    table.append(make_df(spark, COLUMNS, [(1, "again")]))
    table.merge(
        make_df(spark, COLUMNS, [(2, "too")]), deleted=make_df(spark, "k INT", [(2,)])
    )
    assert values(table.read()) == [(None, "n"), (1, "again"), (2, "too")]


@pytest.fixture
def load_cycles(spark, warehouse, configure):
    """Provide a function that upserts cycles, given as {id: day in September}, and returns the changed partitions."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse.table(replace(CYCLES.table, bucket_rows=10))
    sequence = count()

    def upsert_cycles(day_by_id: dict[int, int | None]) -> set[str]:
        starts = {
            key: day and at(f"2025-09-0{day}T23:59") for key, day in day_by_id.items()
        }
        rows = [
            make_delivery(next(sequence), id=key, user_id=1, start_time=start)
            for key, start in starts.items()
        ]
        files_before = set(table.read().inputFiles())
        upsert_latest(table, deliveries(spark, CYCLES, rows))
        return {
            Path(file).parent.name.partition("=")[2]
            for file in files_before ^ set(table.read().inputFiles())
        }

    upsert_cycles({1: 1, 2: 2, 3: 2, 4: 3})
    return upsert_cycles


def test_upsert_rewrites_only_affected_partition(load_cycles, warehouse):
    assert load_cycles({2: 2, 5: 2}) == {"2025-09-02"}
    assert values(warehouse.table(CYCLES.table).read(), "id") == [1, 2, 3, 4, 5]


def test_upsert_moves_keys_between_partitions_and_drops_empty_partition(
    load_cycles, warehouse
):
    table = warehouse.table(CYCLES.table)
    assert load_cycles({1: 4, 2: 4}) == {"2025-09-01", "2025-09-02", "2025-09-04"}
    assert [values(table.read([day]), "id") for day in table.days()] == [
        [3],
        [4],
        [1, 2],
    ]
    assert table.days(at("2025-09-02T23:00"), at("2025-09-04")) == [
        "2025-09-02",
        "2025-09-03",
    ]


def test_undated_rows_are_bucketed_and_can_move_to_date_partition(
    load_cycles, warehouse
):
    assert load_cycles(dict.fromkeys(range(10, 50))) == {
        f"undated-{bucket}" for bucket in range(4)
    }
    assert len(load_cycles({10: 1})) == 2
    assert warehouse.table(CYCLES.table).read().count() == 44


def test_table_is_plain_parquet_and_reads_without_join(load_cycles, warehouse):
    load_cycles({1: 3, 2: 2})
    stored_df = warehouse.table(CYCLES.table).read()
    assert not re.search("Join|Exchange", final_plan(stored_df))
    arrow_tables = [
        pq.ParquetFile(urlparse(file).path).read() for file in stored_df.inputFiles()
    ]
    assert sorted(
        key for arrow_table in arrow_tables for key in arrow_table["id"].to_pylist()
    ) == [1, 2, 3, 4]
    assert all(
        set(arrow_table.column_names) == set(stored_df.columns)
        for arrow_table in arrow_tables
    )


def test_schema_evolution_adds_new_columns_and_keeps_existing(spark, table):
    table.merge(make_df(spark, "k INT, extra DOUBLE", [(1, 0.5)]))
    assert values(table.read().filter("k = 1 OR v = 'b'"), "k", "v", "extra") == [
        (1, None, 0.5),
        (2, "b", None),
    ]


def test_read_returns_snapshot_isolated_from_later_writes(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("k = 1"))
    assert values(table.read()) == [(1, "a")]
    table.truncate()
    assert (snapshot_df.count(), table.read().count(), table.read().columns) == (
        4,
        0,
        ["k", "v"],
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = values(table.read())
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(4).selectExpr(
                "int(id) AS k", "if(id = 3, raise_error('stop'), 'x') AS v"
            )
        )
    assert values(table.read()) == rows_before
    table.merge(make_df(spark, COLUMNS, [(1, "x")]))
    assert values(table.read().filter("k = 1"), "v") == ["x"]


def test_concurrent_write_is_rejected(spark, warehouse, table, monkeypatch):
    original_write = table._write

    def write_after_concurrent_commit(*args):
        warehouse.table(table.spec).append(make_df(spark, COLUMNS, [(7, "first")]))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, COLUMNS, [(7, "second")]))
    assert values(table.read().filter("k = 7"), "v") == ["first"]


def test_superseded_partitions_are_listed_and_not_deleted(spark, table):
    dirs_before = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    table.merge(make_df(spark, COLUMNS, [(2, "x")]))
    (unused_dir,) = (Path(urlparse(folder).path) for folder in table.unused_folders())
    assert unused_dir in dirs_before and unused_dir.is_dir()


def test_reopened_warehouse_reads_table_by_name(spark, warehouse, table):
    table.merge(make_df(spark, COLUMNS, [(2, "x")]))
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.table_names() == ["layer.things"]
    assert values(reopened.read("layer.things")) == values(table.read())
    with pytest.raises(LookupError):
        reopened.read("layer.others")


def test_write_stores_timestamp_statistics_and_preserves_session_config(
    spark, warehouse
):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    table = warehouse.table(TableSpec("layer.times"))
    table.append(spark.sql("SELECT timestamp_seconds(1) AS time"))
    (file,) = table.read().inputFiles()
    assert (
        pq.read_metadata(urlparse(file).path)
        .row_group(0)
        .column(0)
        .statistics.has_min_max
    )
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


def test_scratch_removes_only_its_own_directory(spark):
    retained_df = Scratch(spark).keep(spark.range(2))
    with Scratch(spark) as scratch:
        (file,) = scratch.keep(spark.range(1, numPartitions=1)).inputFiles()
    assert not Path(urlparse(file).path).exists()
    assert retained_df.count() == 2


def test_cluster_requires_shared_scratch_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert scratch_folder(configured_session).startswith("hdfs:///shared/pulselake-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/local"},
                sparkContext=spark_context,
            )
        )
