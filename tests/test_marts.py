"""Tests for incremental mart updates and data quality checks."""

import json
from datetime import timedelta

import pytest

from pulselake.analytics.audits import detect_mart_drift
from pulselake.models.marts import SLEEP_SESSIONS, VITALS
from pulselake.operators.incremental import MarkPolicy
from pulselake.operators.merge import upsert_latest
from pulselake.plans import marts
from pulselake.sources.wearable import RECOVERIES, SLEEPS
from tests.builders import at, deliveries, make_delivery, values


def sleep(seq: int, sleep_id: str, user: int | None, day: int | None) -> dict:
    return make_delivery(
        seq, id=sleep_id, user_id=user, start_time=day and at(f"2025-09-{day:02d}")
    )


FIRST_BATCH = [
    sleep(1, "lead", 1, 20),
    sleep(2, "slow", 2, 10),
    sleep(3, "undated", 1, None),
    sleep(4, "nobody", None, 15),
]
SECOND_BATCH = [
    sleep(5, "tie", 1, 20),
    sleep(6, "late", 2, 12),
    sleep(7, "SLOW", 2, 21),
    sleep(8, "undated too", 3, None),
    sleep(9, "nobody before", None, 14),
    sleep(10, "nobody after", None, 16),
    sleep(11, "newcomer", 3, 1),
]


@pytest.fixture
def run(spark, warehouse):
    def load_and_update(run_no: int, rows: list[dict], **options) -> list[str]:
        """Upsert the rows, update the mart and return the sleep IDs written by this run."""
        upsert_latest(warehouse.table(SLEEPS.table), deliveries(spark, SLEEPS, rows))
        marts.update_mart(warehouse, SLEEP_SESSIONS, stamp={"run": run_no}, **options)
        return values(
            warehouse.table(SLEEP_SESSIONS.table).read().filter(f"run = {run_no}"),
            "sleep_id",
        )

    return load_and_update


@pytest.mark.parametrize(
    ("policy", "taken"),
    [
        (MarkPolicy(), ["slow"]),
        (MarkPolicy(per="user_id"), ["late", "newcomer", "nobody after", "slow"]),
        (
            MarkPolicy(lookback=timedelta(days=5)),
            ["lead", "nobody after", "slow", "tie"],
        ),
    ],
)
def test_incremental_runs_load_only_rows_after_watermark(run, warehouse, policy, taken):
    initial_ids = run(1, FIRST_BATCH, policy=policy)
    assert initial_ids == ["lead", "nobody", "slow", "undated"]
    assert run(2, SECOND_BATCH, policy=policy) == taken
    assert values(warehouse.table(SLEEP_SESSIONS.table).read(), "sleep_id") == sorted(
        {*initial_ids, *taken}
    )


def test_empty_mart_uses_epoch_watermark_and_rerun_loads_nothing(run):
    assert run(1, []) == []
    assert run(2, FIRST_BATCH) == ["lead", "nobody", "slow"]
    assert run(3, FIRST_BATCH) == []


def test_rebuild_repairs_drift(run, warehouse):
    def get_drift():
        rebuilt = SLEEP_SESSIONS.model(
            marts.build_staging_view(warehouse, SLEEP_SESSIONS)
        )
        return values(
            detect_mart_drift(
                warehouse.read("marts.sleep_sessions"), rebuilt, "sleep_id"
            ),
            "sleep_id",
            "drift",
        )

    run(1, FIRST_BATCH)
    run(2, [sleep(5, "nobody", 4, 15), sleep(6, "late", 2, 12)])
    assert get_drift() == [("late", "missing"), ("nobody", "stale")]
    run(3, [], rebuild=True)
    assert get_drift() == []


def test_raw_record_is_preserved_and_layers_are_registered_as_views(
    spark, run, warehouse
):
    run(1, [sleep(1, "A", None, 2)])
    marts.register_views(warehouse)
    (raw,) = values(
        spark.sql(
            "SELECT m.raw FROM marts_sleep_sessions m JOIN staging_sleeps ON sleep_id = raw_id"
        )
    )
    assert (
        json.loads(raw).items()
        >= {"id": "A", "user_id": None, "start": "2025-09-02T00:00:00.000000Z"}.items()
    )


def test_check_failures_are_raised_together_without_modifying_marts(spark, warehouse):
    morning = {
        "user_id": 1,
        "created_at": at("2025-09-01T07:00:00.12"),
        "score": {"resting_heart_rate": 0.0},
    }
    undated = {"user_id": 1, "score": {"recovery_score": 50.0}}
    recoveries = [
        make_delivery(n, cycle_id=n, **fields)
        for n, fields in enumerate([morning, morning, undated])
    ]
    upsert_latest(
        warehouse.table(RECOVERIES.table), deliveries(spark, RECOVERIES, recoveries)
    )
    upsert_latest(
        warehouse.table(SLEEPS.table),
        deliveries(spark, SLEEPS, [sleep(1, "nobody", None, 2)]),
    )
    marts.update_marts(warehouse, at("2025-10-02"))

    with pytest.raises(marts.ChecksFailed) as exc_info:
        marts.check_marts(warehouse)
    failures = {
        (check.mart, check.column_name, check.check_name, check.failures)
        for check in exc_info.value.failures
    }
    assert failures == {
        ("sleep_sessions", "user_id", "not_null", 1),
        ("vitals", "vital_key", "unique", 1),
    }
    assert values(marts.find_failing_keys(warehouse, VITALS)) == [
        ("c01b7fbfb1a18bcdf4d4930ed9721ce6", 2)
    ]
    assert values(marts.find_failing_rows(warehouse, SLEEP_SESSIONS), "sleep_id") == [
        "nobody"
    ]
    assert values(warehouse.read("marts.vitals"), "measure_time") == [
        *[morning["created_at"]] * 2,
        at("2025-10-02"),
    ]
