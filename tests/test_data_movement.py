"""Tests for how much data table updates shuffle, broadcast and write. All reports and payloads are synthetic."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from pulselake.models.marts import LAB_RESULTS, SLEEP_SESSIONS
from pulselake.operators.incremental import MarkPolicy
from pulselake.operators.key_set import KeySet
from pulselake.operators.merge import upsert_latest
from pulselake.plans import documents
from pulselake.plans.marts import update_mart
from pulselake.plans.wearable import ingest_pages
from pulselake.sources.documents import landed_uploads, text_layer
from pulselake.sources.fhir import OBSERVATIONS
from pulselake.sources.wearable import CYCLES, RECOVERIES, SLEEPS
from pulselake.storage.layout import TableSpec
from tests.builders import at, lab_file, make_landed_df, page, values
from tests.scans import count_scanned_rows

LINES = 20
PAYLOAD_BYTES = 2048


class ExchangeMetrics(NamedTuple):
    rows: int
    shuffled_bytes: int
    broadcast_rows: int


def measure_exchanges(df: DataFrame) -> ExchangeMetrics:
    """Execute a query and return its row count, total shuffled bytes and total broadcast rows."""

    def sum_metric(node, node_name: str, metric: str) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan(), node_name, metric)
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan(), node_name, metric)
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == node_name else 0
        )
        children = node.children()
        return value + sum(
            sum_metric(children.apply(index), node_name, metric)
            for index in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    count = plan.execute().count()
    return ExchangeMetrics(
        count,
        sum_metric(plan, "Exchange", "dataSize"),
        sum_metric(plan, "BroadcastExchange", "numOutputRows"),
    )


@pytest.fixture
def watch_writes(monkeypatch):
    """Return a function that starts recording exchange metrics for writes whose path contains a given substring."""

    def start_recording(path_substring: str = "") -> list[ExchangeMetrics]:
        metrics = []
        original_write = DataFrameWriter.parquet

        def write_with_metrics(writer: DataFrameWriter, path: str) -> None:
            if path_substring in path:
                metrics.append(measure_exchanges(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        return metrics

    return start_recording


@pytest.fixture
def small_buckets(monkeypatch):
    """Reduce the rows per key bucket by a factor of 1000."""
    original_buckets_for = TableSpec.buckets_for
    monkeypatch.setattr(
        TableSpec,
        "buckets_for",
        lambda spec, row_count: original_buckets_for(spec, 1000 * row_count),
    )


def ingest_reports(warehouse, file_ids: range) -> None:
    files = [
        lab_file(n, "\n".join(f"TEST {line}  {n} mg/dL  1-9" for line in range(LINES)))
        for n in file_ids
    ]
    documents.ingest_documents(
        warehouse, landed_uploads(make_landed_df(warehouse.spark, "lab_files", files))
    )


def test_observations_are_written_once_per_parse_and_never_shuffled(
    warehouse, small_buckets, watch_writes
):
    writes = watch_writes("lab_raw/observations")
    table = warehouse.table(OBSERVATIONS.table)
    ingest_reports(warehouse, range(20))
    documents.queue_again(warehouse)
    documents.parse_queue(warehouse, at("2025-09-02"))
    (total_payload_size,) = values(table.read(), "sum(length(raw))")
    assert [write.rows for write in writes] == [20 * LINES] * 2
    assert max(write.shuffled_bytes for write in writes) < total_payload_size / 4
    assert (table.read().count(), len(table.partitions())) == (20 * LINES, 4)


def test_reparse_after_rebucketing_replaces_only_requeued_reports(
    warehouse, small_buckets
):
    ingest_reports(warehouse, range(10))
    ingest_reports(warehouse, range(10, 40))
    table = warehouse.table(OBSERVATIONS.table)
    predicate = "value_num % 3 = 0 OR pmod(hash(document_sha256), 8) = 7"
    expected = values(
        table.read().filter(f"NOT ({predicate}) OR code_text = 'TEST 0'"), "id", "raw"
    )
    documents.queue_again(
        warehouse,
        table.read().filter(predicate).selectExpr("document_sha256 AS sha256"),
    )

    def decode_first_line(content):
        return text_layer(F.substring_index(content.cast("string"), "\n", 1))

    documents.parse_queue(warehouse, at("2025-09-02"), decode_first_line)
    assert values(table.read(), "id", "raw") == expected


def test_large_report_batch_is_not_broadcast(warehouse, watch_writes, monkeypatch):
    ingest_reports(warehouse, range(15))
    monkeypatch.setattr(documents, "_MOST_BROADCAST", 10, raising=False)
    writes = watch_writes()
    ingest_reports(warehouse, range(30))
    assert sum(write.broadcast_rows for write in writes) == 0
    status_df = documents.read_documents(warehouse).select("attempts", "observations")
    assert measure_exchanges(status_df).broadcast_rows == 0
    assert values(status_df) == [(1, LINES)] * 30


def test_large_key_lookup_broadcasts_at_most_one_row_per_four_keys(spark):
    metrics = measure_exchanges(
        KeySet(spark.range(0, 800_000, 2), ["id"]).pick(spark.range(1000))
    )
    assert metrics.rows == 500
    assert metrics.broadcast_rows <= 400_000 / 4


def sleeps(ids_df: DataFrame, batch_no: int) -> DataFrame:
    """Build sleep records for ten users, with consecutive IDs starting ten seconds apart."""
    return ids_df.selectExpr(
        "string(id) AS id",
        "id % 10 AS user_id",
        "timestamp_seconds(10 * id) AS start",
        f"repeat(md5(string(id)), {PAYLOAD_BYTES // 32}) AS raw",
        f"struct({batch_no} AS batch_no, id AS seq, 0 AS position) AS arrival",
        f"timestamp_seconds({batch_no}) AS received_at",
    )


def test_per_user_watermarks_shuffle_only_new_payloads(
    spark, warehouse, configure, watch_writes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_table = warehouse.table(SLEEPS.table)
    upsert_latest(raw_table, sleeps(spark.range(8700), 1))
    update_mart(
        warehouse,
        SLEEP_SESSIONS,
        raw=raw_table.read().filter("arrival.seq BETWEEN 5 AND 8649"),
    )
    writes = watch_writes()
    update_mart(
        warehouse,
        SLEEP_SESSIONS,
        policy=MarkPolicy(per="user_id"),
        raw=raw_table.read(),
    )
    assert sum(write.shuffled_bytes for write in writes) < 8700 * PAYLOAD_BYTES / 10
    assert values(
        warehouse.table(SLEEP_SESSIONS.table).read(), "int(sleep_id)"
    ) == list(range(5, 8700))


@pytest.fixture
def all_large(configure, monkeypatch):
    """Treat every partition as large, and every batch as too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("pulselake.storage.warehouse._SMALL_BYTES", 1, raising=False)


@pytest.mark.parametrize("step", [1000, 8], ids=["listed", "sieved"])
def test_upsert_copies_unchanged_partition_rows_without_shuffle(
    spark, warehouse, all_large, watch_writes, step
):
    table = warehouse.table(SLEEPS.table)
    upsert_latest(table, sleeps(spark.range(20_000), 1))
    writes = watch_writes()
    upsert_latest(
        table,
        sleeps(spark.range(0, 20_000, step), 2).withColumn(
            "start", F.lit(at("2025-09-01"))
        ),
    )
    assert writes[0].shuffled_bytes < 20_000 * PAYLOAD_BYTES * 0.6
    stored_rows = values(
        table.read(), "int(id)", "arrival.batch_no", "first_arrival.batch_no"
    )
    assert stored_rows == [(n, 1 if n % step else 2, 1) for n in range(20_000)]
    assert table.read(["2025-09-01"]).count() == 20_000 // step


def test_upsert_compacts_partition_with_small_files(spark, warehouse, monkeypatch):
    table = warehouse.table(SLEEPS.table)
    table.rewrite(
        (),
        table.read(()),
        sleeps(spark.range(120, numPartitions=12), 1).drop("received_at"),
    )
    assert len(table.read().inputFiles()) == 12
    monkeypatch.setattr(
        "pulselake.storage.paths.SharedFolder.size", lambda folder, name: 10_000_000
    )
    upsert_latest(table, sleeps(spark.range(1), 2))
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 120)


@pytest.mark.parametrize("step", [10, 8], ids=["listed", "sieved"])
def test_merge_copies_unchanged_partition_rows_without_shuffle(
    spark, warehouse, all_large, watch_writes, step
):
    def make_mart_df(ids_df: DataFrame, batch_no: int) -> DataFrame:
        columns = [
            "nullif(id, '0') AS sleep_id",
            "start AS start_time",
            "raw",
            "arrival.batch_no",
        ]
        return sleeps(ids_df, batch_no).selectExpr(*columns)

    table = warehouse.table(SLEEP_SESSIONS.table)
    table.merge(make_mart_df(spark.range(20_000), 1))
    writes = watch_writes()
    table.merge(make_mart_df(spark.range(0, 20_000, step), 2))
    assert writes[0].shuffled_bytes < 20_000 * PAYLOAD_BYTES / 3
    non_null_key_rows = [(n, 1 if n % step else 2) for n in range(1, 20_000)]
    assert values(table.read(), "int(sleep_id)", "batch_no") == [
        (None, 1),
        (None, 2),
        *non_null_key_rows,
    ]


def test_undated_mart_is_built_in_one_write(warehouse, small_buckets, watch_writes):
    ingest_reports(warehouse, range(20))
    writes = watch_writes("marts/lab_results")
    update_mart(warehouse, LAB_RESULTS)
    assert [write.rows for write in writes] == [20 * LINES]


def test_ingesting_new_reports_scans_existing_observations_once(
    warehouse, small_buckets
):
    ingest_reports(warehouse, range(10))
    table = warehouse.table(OBSERVATIONS.table)
    assert (
        count_scanned_rows(
            lambda: ingest_reports(warehouse, range(10, 30)), table.location
        )
        == 10 * LINES
    )
    assert (table.read().count(), len(table.partitions())) == (30 * LINES, 4)


def test_undated_mart_is_not_scanned_to_size_buckets(warehouse, small_buckets):
    ingest_reports(warehouse, range(20))
    table = warehouse.table(LAB_RESULTS.table)
    assert (
        count_scanned_rows(lambda: update_mart(warehouse, LAB_RESULTS), table.location)
        == 0
    )
    assert table.read().count() == 20 * LINES


def test_empty_and_duplicate_reports_add_no_observations(
    spark, warehouse, small_buckets
):
    def ingest(*files: dict) -> list:
        documents.ingest_documents(
            warehouse, landed_uploads(make_landed_df(spark, "lab_files", list(files)))
        )
        return values(warehouse.table(OBSERVATIONS.table).read(), "value_num")

    duplicate_line_report = lab_file(2, "LDL  7  1-9\nLDL  7  1-9", patient_id=None)
    assert ingest(lab_file(1, "no results")) == []
    assert ingest(duplicate_line_report, duplicate_line_report) == [7]
    assert ingest(duplicate_line_report, lab_file(3, "")) == [7]


def test_daily_refresh_processes_only_batch_keys_and_refresh_day(
    spark, warehouse, all_large, watch_writes
):
    def make_pages_df(batch_no: int, cycle_ids: range) -> DataFrame:
        timestamps = {n: f"2025-09-{5 if n else 11:02d}T01:00:00Z" for n in cycle_ids}
        common_fields = {"user_id": 1, "note": "x" * PAYLOAD_BYTES}
        bodies = {
            "cycles": [
                {"id": n, "start": ts, **common_fields} for n, ts in timestamps.items()
            ],
            "recoveries": [
                {"cycle_id": n, "created_at": ts, **common_fields}
                for n, ts in timestamps.items()
            ],
        }
        rows = [
            page(batch_no, name, body, batch_no, daily_refresh=batch_no > 1)
            for name, body in bodies.items()
        ]
        return make_landed_df(spark, "api_pages", rows)

    ingest_pages(
        warehouse,
        make_pages_df(1, range(500)),
        ["cycles", "recoveries"],
        daily_refresh=True,
    )
    writes = watch_writes()
    ingest_pages(
        warehouse,
        make_pages_df(2, range(1, 2)),
        ["cycles", "recoveries"],
        daily_refresh=True,
    )
    assert sum(write.shuffled_bytes for write in writes) < 500 * PAYLOAD_BYTES / 10
    for resource in (CYCLES, RECOVERIES):
        stored_rows = values(
            warehouse.table(resource.table).read(), *resource.key, "arrival.batch_no"
        )
        assert stored_rows == [(1, 2), *[(n, 1) for n in range(2, 500)]]
