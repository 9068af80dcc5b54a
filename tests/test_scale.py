"""Tests for physical plan properties that determine how well jobs scale on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulselake.analytics.labs import compute_trends
from pulselake.analytics.unusual_mornings import detect_morning_anomalies
from pulselake.functions.times import HOUR, time_bucket
from pulselake.models.marts import MARTS, SLEEP_SESSIONS
from pulselake.operators.incremental import MarkPolicy
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import upsert_latest
from pulselake.operators.ordered import Running, with_running_aggregates
from pulselake.plans.marts import build_staging_view, update_mart
from pulselake.plans.wearable import ingest_pages
from pulselake.queries import RUN_TIME, SINCE, UNTIL, analytics, canonical, labs, steps
from pulselake.sources.landing import Landing
from pulselake.sources.wearable import RECOVERIES, SLEEPS
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Table
from tests.builders import at, deliveries, make_delivery, final_plan, values


@pytest.fixture
def data_dir(data_root, configure) -> str:
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return str(data_root / "sf0.001")


@pytest.fixture
def one_third_hot(spark):
    """Return a skewed DataFrame spanning 100 days, with a third of the rows belonging to user 0."""
    return spark.range(60_000, numPartitions=16).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 5000) AS user_id",
        "timestamp_seconds(id * 144) AS time",
    )


def test_running_aggregates_balance_skewed_group_across_partitions(
    one_third_hot, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    running_df = with_running_aggregates(
        one_third_hot,
        ["user_id"],
        ["time"],
        time_bucket("time", HOUR),
        before={"earlier": Running(F.sum, F.lit(1))},
    )
    stats_df = (
        running_df.groupBy(F.spark_partition_id().alias("task"))
        .agg(F.count("*"), F.max("earlier"))
        .drop("task")
    )
    partition_sizes, running_counts = zip(*values(stats_df))
    assert max(partition_sizes) < 1.2 * 60_000 / 20
    assert max(running_counts) >= 19_999


def test_lookup_join_splits_skewed_partitions(one_third_hot, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    watermarks_df = one_third_hot.groupBy("user_id").agg(F.max("time").alias("mark"))
    assert "skew=true" in final_plan(
        lookup_join(one_third_hot, watermarks_df, ["user_id"])
    )


def _largest_task_share(df, configure) -> float:
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = values(df.withColumn("task", F.spark_partition_id()), "task", "hash(*)")
    return max(Counter(partition_id for partition_id, _ in rows).values()) / len(rows)


def test_morning_anomalies_balance_skewed_user_across_partitions(
    spark, one_third_hot, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vitals_df = one_third_hot.selectExpr(
        "id AS cycle_id", "user_id", "50D + id % 7 AS recovery_resting_heart_rate"
    )
    recoveries_df = vitals_df.unionByName(
        deliveries(spark, RECOVERIES, []), allowMissingColumns=True
    )
    assert (
        _largest_task_share(
            detect_morning_anomalies(recoveries_df, deliveries(spark, SLEEPS, [])),
            configure,
        )
        < 1.2 / 8
    )


def test_lab_trends_balance_tied_timestamps_across_partitions(spark, configure):
    tied_cols = [
        "'self' AS patient_id",
        "'a' AS code",
        "'g' AS unit",
        "timestamp_seconds(0) AS effective_datetime",
    ]
    labs_df = spark.range(20_000).selectExpr(
        "'ob-' || md5(string(id)) AS id", "1D AS value_num", *tied_cols
    )
    assert _largest_task_share(compute_trends(labs_df), configure) < 1.5 / 8
    assert [
        result_no for _, result_no in values(compute_trends(labs_df), "id", "result_no")
    ] == list(range(1, 20_001))


def test_personal_bests_deduplicate_before_shuffle_and_prune_nested_fields(
    spark, data_dir
):
    plan = final_plan(analytics.personal_bests(spark, data_dir))
    assert len(re.findall(r"WindowGroupLimit.*Partial", plan)) == 2
    assert "score:struct<strain:double>>" in plan


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_watermark_filter_is_pushed_down_to_scan(spark, warehouse, data_dir, mart):
    for load in Landing(spark, data_dir).loads_of(mart.source)[:2]:
        upsert_latest(warehouse.table(mart.source.table), load.deliveries(mart.source))
    mart_df = mart.rows(
        build_staging_view(warehouse, mart), RUN_TIME, for_time_filter=True
    )
    incremental_df = MarkPolicy().new_rows(mart_df, mart_df.limit(0), mart.time_column)
    assert re.search(
        rf"PushedFilters: \[[^\]]*GreaterThan\(`?{mart.source.day_of}",
        final_plan(incremental_df),
    )


def test_mart_update_prunes_partitions_before_watermark(spark, warehouse, monkeypatch):
    def load_sleeps(days: range) -> None:
        rows = [
            make_delivery(day, id=str(day), start_time=at(f"2025-09-0{day}"))
            for day in days
        ]
        upsert_latest(warehouse.table(SLEEPS.table), deliveries(spark, SLEEPS, rows))
        update_mart(warehouse, SLEEP_SESSIONS)

    load_sleeps(range(1, 6))
    merged_dfs = []
    monkeypatch.setattr(Table, "merge", lambda table, df: merged_dfs.append(df))
    load_sleeps(range(6, 7))
    assert sorted(file.split("/")[-2] for file in merged_dfs[0].inputFiles()) == [
        "_day=2025-09-05",
        "_day=2025-09-06",
    ]
    assert values(merged_dfs[0], "sleep_id") == ["6"]


def test_per_user_watermark_reads_full_rows_only_from_partitions_with_new_data(
    spark, warehouse, monkeypatch
):
    def load_sleeps(user_by_day: dict[int, int]) -> None:
        rows = [
            make_delivery(
                day, id=str(day), user_id=user, start_time=at(f"2025-09-0{day}")
            )
            for day, user in user_by_day.items()
        ]
        upsert_latest(warehouse.table(SLEEPS.table), deliveries(spark, SLEEPS, rows))
        update_mart(warehouse, SLEEP_SESSIONS, policy=MarkPolicy(per="user_id"))

    load_sleeps({1: 1, 2: 2, 5: 2})
    original_keep, input_files = Scratch.keep, []
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: input_files.extend(df.inputFiles())
        or original_keep(scratch, df),
    )
    load_sleeps({3: 1, 4: 2, 6: 2})
    assert sorted(
        file.split("/")[-2][-2:] for file in input_files if "wearable_raw" in file
    ) == ["03", "06"]
    assert values(warehouse.table(SLEEP_SESSIONS.table).read(), "sleep_id") == [
        "1",
        "2",
        "3",
        "5",
        "6",
    ]


def test_upsert_joins_only_to_find_affected_partitions(spark, warehouse, monkeypatch):
    rows = [
        make_delivery(day, id=str(day), start_time=at(f"2025-09-0{day}"))
        for day in range(1, 6)
    ]
    upsert_latest(warehouse.table(SLEEPS.table), deliveries(spark, SLEEPS, rows))
    rewrite_args = []
    monkeypatch.setattr(
        Table, "rewrite", lambda table, days, df: rewrite_args.extend([days, df])
    )
    upsert_latest(warehouse.table(SLEEPS.table), deliveries(spark, SLEEPS, rows[2:3]))
    assert rewrite_args[0] == {"2025-09-03"} and len(rewrite_args[1].inputFiles()) == 1
    assert "Join" not in final_plan(rewrite_args[1])


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (labs.lab_parse_dry_run, 0),
        (steps.flatten_sleeps, 0),
        (labs.dated_report_results, 1),
        (steps.vitals_unpivot, 1),
        (canonical.layer_reconciliation, 1),
    ],
)
def test_parsing_uses_single_scan_and_no_python_udfs(spark, data_dir, query, shuffles):
    plan = final_plan(query(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        shuffles,
        0,
    )


def test_filters_do_not_reparse_payload(spark, data_dir):
    # One call validates the payload and one extracts its fields.
    assert (
        final_plan(
            steps.flatten_observations(spark, data_dir).filter("value_num > 0")
        ).count("from_json(")
        == 2
    )
    # One call validates and splits the page, and one parses the record. The other two run only for invalid pages.
    assert (
        final_plan(steps.flatten_sleeps(spark, data_dir).filter("nap")).count(
            "from_json("
        )
        == 2 + 2
    )


def test_windowed_ingest_scans_pages_once(spark, warehouse, data_dir):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    pages_df = Landing(spark, data_dir).table("api_pages")
    ingest_pages(
        warehouse,
        pages_df.mapInArrow(count_rows, pages_df.schema),
        ["recoveries"],
        since=SINCE,
        until=UNTIL,
    )
    assert rows_scanned.value == pages_df.count()


@pytest.mark.parametrize(
    "query",
    [
        analytics.workout_cycle_assignment,
        analytics.workout_relative_intensity,
        analytics.lab_vitals_context,
        analytics.lab_trends,
        analytics.sleep_episodes,
    ],
)
def test_temporal_joins_avoid_cross_joins_and_single_partition(spark, data_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition", final_plan(query(spark, data_dir))
    )
