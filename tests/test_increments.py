"""Tests that incremental load cost, measured in bytes read and rows rewritten, scales with batch size."""

from collections.abc import Callable
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.models.identity import IDENTITIES
from pulselake.models.marts import MARTS, SLEEP_SESSIONS
from pulselake.operators.key_set import KeySet
from pulselake.operators.merge import insert_if_absent, upsert_latest
from pulselake.plans import documents
from pulselake.plans.check_counts import aggregate_check_counts, update_check_counts
from pulselake.plans.marts import build_check_report
from pulselake.sources.documents import landed_uploads
from pulselake.sources.wearable import PROFILE, SLEEPS
from pulselake.storage.layout import TableSpec
from pulselake.storage.warehouse import Table, Warehouse
from tests.builders import at, make_df, lab_file, make_landed_df, values
from tests.comparison import assert_same_rows

ROWS_PER_DAY = 20_000


@pytest.fixture
def bytes_read(spark):
    """Measure the bytes Hadoop reads for a job. Vectored I/O is disabled because it bypasses Hadoop's counters."""

    def measure(job: Callable) -> int:
        def get_total_bytes_read() -> int:
            counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
            return sum(counter.getBytesRead() for counter in counters)

        bytes_before = get_total_bytes_read()
        job()
        return get_total_bytes_read() - bytes_before

    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    yield measure
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def delivered(ids_df, batch_no: int, *columns: str):
    arrival_expr = (
        f"struct({batch_no} AS batch_no, id AS seq, 0 AS position) AS arrival"
    )
    return ids_df.selectExpr(
        *columns, arrival_expr, f"timestamp_seconds({batch_no}) AS received_at"
    )


def sleeps(ids_df, batch_no: int):
    start_expr = f"timestamp_seconds(id div {ROWS_PER_DAY} * 86400) AS start"
    return delivered(
        ids_df,
        batch_no,
        "md5(string(id)) AS id",
        start_expr,
        "sha2(string(id), 512) AS raw",
    )


def count_rewritten_rows(table: Table, job: Callable) -> int:
    old_files = set(table.read().inputFiles())
    job()
    return sum(
        pq.read_metadata(urlparse(file).path).num_rows
        for file in set(table.read().inputFiles()) - old_files
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def corrupt_files(files) -> None:
    """Overwrite files created by the test with invalid Parquet so that any read of them fails."""
    for file in files:
        Path(urlparse(file).path).write_bytes(b"not Parquet")


def test_small_batch_bytes_read_grow_sublinearly_with_table_size(spark, bytes_read):
    batch_df = sleeps(spark.range(-10, 10), 2)
    upsert_bytes = {}
    for days in (3, 30):
        table = Warehouse.in_scratch(spark).table(SLEEPS.table)
        upsert_latest(table, sleeps(spark.range(days * ROWS_PER_DAY), 1))
        key_scan_bytes = bytes_read(table.read().selectExpr("sum(length(id))").collect)
        insert_bytes = bytes_read(
            lambda: insert_if_absent(table, batch_df.drop("received_at"))
        )
        upsert_bytes[days] = bytes_read(lambda: upsert_latest(table, batch_df))
        print(
            f"{days} days: key scan {key_scan_bytes}, insert {insert_bytes}, upsert {upsert_bytes[days]} bytes"
        )
        assert values(table.read().groupBy("arrival.batch_no").count()) == [
            (1, days * ROWS_PER_DAY - 10),
            (2, 20),
        ]
    assert insert_bytes < key_scan_bytes / 3
    assert upsert_bytes[30] < 2.5 * upsert_bytes[3]


def test_batch_too_large_for_in_list_or_broadcast_shuffles_only_batch_keys(
    spark, warehouse, configure
):
    table = warehouse.table(SLEEPS.table)
    upsert_latest(table, sleeps(spark.range(10 * ROWS_PER_DAY), 1))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = table.matching(
        sleeps(spark.range(-ROWS_PER_DAY, 10 * ROWS_PER_DAY, 50), 2)
    ).select("arrival.seq")
    assert sorted(seq for (seq,) in matched_df.collect()) == list(
        range(0, 10 * ROWS_PER_DAY, 50)
    )
    assert 4400 < count_shuffled_rows(matched_df) < 4 * 4400


@pytest.mark.parametrize("most_listed", [1, 2000], ids=["joined", "listed"])
@pytest.mark.parametrize(
    "key", ["id", "'it''s ' || id", "timestamp_seconds(id)", "string(X'FF') || id"]
)
def test_key_set_matches_same_rows_with_in_list_or_join(
    spark, scratch, key, most_listed
):
    df = scratch.keep(
        spark.range(40).selectExpr(
            "id", f"if(id = 0, NULL, {key}) AS k", "id % 2 AS part"
        )
    )
    batch_df = df.filter("id IN (0, 3, 8, 30)").withColumn(
        "part", F.lit(0).cast("long")
    )
    assert values(KeySet(batch_df, ["k"], most_listed).pick(df), "id") == [3, 8, 30]
    assert values(KeySet(batch_df, ["k", "part"], most_listed).pick(df), "id") == [
        8,
        30,
    ]
    assert KeySet(batch_df.filter("id = 0"), ["k"], most_listed).pick(df).isEmpty()


def test_small_profile_upsert_rewrites_under_ten_percent_of_rows(spark, warehouse):
    def upsert_profiles(ids_df, batch_no: int) -> None:
        upsert_latest(
            table,
            delivered(
                ids_df, batch_no, "id AS user_id", f"'name {batch_no}' AS first_name"
            ),
        )

    table = warehouse.table(PROFILE.table)
    upsert_profiles(spark.range(200_000), 1)
    assert (
        count_rewritten_rows(table, lambda: upsert_profiles(spark.range(20), 2))
        < 20_000
    )
    assert values(table.read().groupBy("first_name").count()) == [
        ("name 1", 199_980),
        ("name 2", 20),
    ]


def test_bucket_count_grows_with_table_and_merge_still_matches_all_keys(
    spark, warehouse
):
    table = warehouse.table(
        TableSpec("layer.things", ("k",), "k BIGINT, v INT", bucket_rows=20)
    )
    bucket_counts = []
    for step, row_count in enumerate((30, 90, 400, 400)):
        table.merge(spark.range(row_count).selectExpr("id AS k", f"{step} AS v"))
        assert values(table.read()) == [(key, step) for key in range(row_count)]
        bucket_counts.append(len(table.partitions()))
    assert bucket_counts == [1, 4, 16, 16]


def make_mart_df(spark, mart, rows: list[tuple]):
    """Build a mart DataFrame from (key, required value, month) tuples, dating each row to the first of its month."""
    schema = (
        f"{mart.key} STRING, {mart.not_null[0]} STRING, {mart.time_column} TIMESTAMP"
    )
    return make_df(
        spark,
        schema,
        [(key, value, month and at(f"2025-0{month}-01")) for key, value, month in rows],
    )


def test_partition_check_counts_match_full_check_after_each_write(spark, warehouse):
    table = warehouse.table(SLEEP_SESSIONS.table)
    changes = [
        (table.replace, [], 0),
        (
            table.append,
            [("a", "u", 1), ("b", None, 2), (None, "u", 2), ("c", "u", None)],
            0,
        ),
        (table.append, [("a", "u", 3), ("a", "u", 4), ("d", "u", 4), ("d", "u", 4)], 2),
        (lambda df: table.rewrite(["2025-04-01"], df), [("e", None, 5)], 1),
        (table.merge, [("a", "u", 5), ("b", "u", 2)], 0),
    ]
    for write, rows, duplicate_key_count in changes:
        write(make_mart_df(spark, SLEEP_SESSIONS, rows))
        report_df = aggregate_check_counts(
            update_check_counts(warehouse, [SLEEP_SESSIONS])
        )
        assert_same_rows(report_df, build_check_report({SLEEP_SESSIONS: table.read()}))
        assert values(report_df.filter("check_name = 'unique'"), "failures") == [
            duplicate_key_count
        ]


def test_new_check_covers_unchanged_partitions(spark, warehouse):
    df = make_mart_df(spark, SLEEP_SESSIONS, [("a", None, 1), ("b", "u", 2)])
    warehouse.table(SLEEP_SESSIONS.table).replace(df)
    update_check_counts(warehouse, [replace(SLEEP_SESSIONS, not_null=())])
    assert_same_rows(
        aggregate_check_counts(update_check_counts(warehouse, [SLEEP_SESSIONS])),
        build_check_report({SLEEP_SESSIONS: df}),
    )


@pytest.mark.parametrize(
    "mart", [mart for mart in MARTS if mart.hashed_key], ids=lambda mart: mart.name
)
def test_time_keyed_mart_checks_skip_unchanged_partitions(spark, warehouse, mart):
    table = warehouse.table(mart.table)
    rows = [("a", None, 1), ("a", "u", 1), ("b", "u", 2), ("b", "u", 2)]
    table.replace(make_mart_df(spark, mart, rows[:3]))
    update_check_counts(warehouse, [mart])
    corrupt_files(table.read(table.days()[:1]).inputFiles())
    table.append(make_mart_df(spark, mart, rows[3:]))
    for _ in range(2):
        report_df = aggregate_check_counts(update_check_counts(warehouse, [mart]))
        assert_same_rows(
            report_df, build_check_report({mart: make_mart_df(spark, mart, rows)})
        )


def test_id_keyed_mart_checks_avoid_full_scan_of_unchanged_partitions(
    spark, warehouse, bytes_read
):
    def append_and_measure_checks(ids_df) -> int:
        df = sleeps(ids_df, 1).selectExpr(
            "id AS sleep_id", "raw AS user_id", "start AS start_time"
        )
        warehouse.table(SLEEP_SESSIONS.table).append(df)
        return bytes_read(lambda: update_check_counts(warehouse, [SLEEP_SESSIONS]))

    full_check_bytes = append_and_measure_checks(spark.range(10 * ROWS_PER_DAY))
    assert (
        append_and_measure_checks(spark.range(-ROWS_PER_DAY - 20, -ROWS_PER_DAY))
        < full_check_bytes / 10
    )


def test_retry_reads_only_files_containing_queued_documents(spark, warehouse):
    def ingest(*files: dict) -> documents.DocumentRun:
        return documents.ingest_documents(
            warehouse, landed_uploads(make_landed_df(spark, "lab_files", list(files)))
        )

    ingest(lab_file(1, "LDL  9  1-9"))
    parsed_files = warehouse.table(documents.DOCUMENTS).read().inputFiles()
    # Simulated corruption: this byte is not valid UTF-8.
    assert ingest(lab_file(2, b"\xff")).documents_failed == 1
    corrupt_files(parsed_files)
    assert documents.parse_queue(warehouse, at("2025-09-02")) == (0, 1)
