"""Tests for ingesting API pages into raw tables: upserts, quarantine, time windows, daily refresh and retries."""

import json

import pytest

from pulselake.plans.load import QUARANTINE
from pulselake.plans.wearable import ingest_pages, write_feed
from pulselake.sources.wearable import (
    BODY,
    BODY_PER_ACCOUNT,
    CYCLES,
    PROFILE,
    RECOVERIES,
    SLEEPS,
)
from pulselake.storage.warehouse import Table, Warehouse
from tests.builders import at, make_landed_df, page, values
from tests.comparison import assert_same_rows

# Batch 2 is fetched on 12 September, so it refreshes the 11th.
YESTERDAY = "2025-09-11T05:00:00Z"
EARLIER = "2025-09-10T23:59:59.999999Z"


@pytest.fixture
def ingest(spark, warehouse):
    def run(pages: list[dict], *resources: str, **options):
        return ingest_pages(
            Warehouse(spark, warehouse.root),
            make_landed_df(spark, "api_pages", pages),
            resources,
            **options
        )

    return run


@pytest.fixture
def stored(warehouse):
    return lambda resource, *columns: values(
        warehouse.table(resource.table).read(), *columns
    )


def cycle(cycle_id: int, start: str | None = None, **fields) -> dict:
    return {"id": cycle_id, "user_id": 1, "start": start, **fields}


def make_refresh_page(page_id: int, resource: str, body, **columns) -> dict:
    return page(page_id, resource, body, batch_no=2, daily_refresh=True, **columns)


def test_latest_record_overwrites_all_columns_except_created_at(ingest, stored):
    scored_cycle = cycle(
        1, score={"strain": 9, "average_heart_rate": 70.5}, firmware="7"
    )
    ingest(
        [page(1, "cycles", [scored_cycle, cycle(2, score={"unknown": None})])], "cycles"
    )
    assert stored(CYCLES, "id", "cycle_average_heart_rate", "score IS NOT NULL") == [
        (1, 71, True),
        (2, None, True),
    ]
    assert json.loads(stored(CYCLES, "raw")[0]) == scored_cycle

    ingest(
        [page(0, "cycles", [scored_cycle, cycle(1, score={})], batch_no=2)], "cycles"
    )
    updated_row = stored(
        CYCLES, "id", "cycle_strain", "score", "created_at", "updated_at"
    )[0]
    assert updated_row == (
        1,
        None,
        None,
        at("2025-09-11T01:00"),
        at("2025-09-12T01:00"),
    )


def test_replaying_older_batch_is_noop(ingest, stored, warehouse):
    old_pages = [page(1, "sleeps", [{"id": "AB", "nap": True}, {"nap": True}])]
    for pages in (
        old_pages,
        [page(2, "sleeps", [{"id": "ab", "nap": False}], batch_no=2)],
        old_pages,
    ):
        ingest(pages, "sleeps")
    assert stored(SLEEPS, "id", "nap") == [("ab", False)]
    assert values(warehouse.table(QUARANTINE).read(), "reason", "raw") == [
        ("missing id", '{"nap":true}')
    ]


def test_invalid_records_and_pages_do_not_block_valid_data(ingest, stored, warehouse):
    profile = {"user_id": 1, "email": "", "first_name": "Ada", "last_name": "Test"}
    # The malformed response bodies are synthetic.
    pages = [
        page(1, "cycles", [{"id": 1}, {"user_id": 1}, cycle(3)]),
        page(2, "cycles", '{"records": [{"id": 4, "user_id": 1}, {"id"'),
        page(3, "cycles", [cycle(5)], http_status=429),
        page(4, "profile", profile),
        page(5, "profile", {**profile, "first_name": None}),
        page(6, "sleeps", None),
        page(7, "body", ""),
        page(8, "journal", [cycle(6)]),
    ]
    assert values(
        ingest(pages),
        "resource",
        "records_fetched",
        "records_loaded",
        "bad_pages",
        "status",
        "error",
    ) == [
        ("body", 1, 1, 0, "success", None),
        ("cycles", 3, 1, 2, "error", "missing user_id"),
        ("profile", 2, 1, 0, "error", "missing first_name"),
        ("recoveries", 0, 0, 0, "success", None),
        ("sleeps", 0, 0, 1, "success", None),
        ("workouts", 0, 0, 0, "success", None),
    ]
    assert (stored(CYCLES, "id"), stored(PROFILE, "first_name")) == ([3], ["Ada"])
    bad_pages_df = warehouse.table(QUARANTINE).read().filter("NOT is_record")
    assert values(bad_pages_df, "reason") == [
        "body is not a JSON object",
        "http status 429",
        "missing body",
    ]


def test_unknown_resource_is_rejected_before_any_write(ingest, warehouse):
    with pytest.raises(ValueError, match="journal"):
        ingest([page(1, "cycles", [cycle(1)])], "cycles", "journal")
    assert warehouse.table_names() == []


def test_body_table_keeps_one_row_unless_keyed_by_account(ingest, stored):
    pages = [
        page(1, "body", {"height_meter": 1.7}),
        page(2, "body", {"max_heart_rate": 180.5}, account_id=2),
    ]
    ingest(pages, "body")
    ingest(pages, "body", body_per_account=True)
    assert stored(BODY, "height_meter", "max_heart_rate") == [(None, 181)]
    assert stored(BODY_PER_ACCOUNT, "account_id", "height_meter") == [
        (1, 1.7),
        (2, None),
    ]


def test_time_window_is_half_open_and_filters_recoveries_by_cycle_start(
    ingest, stored, warehouse
):
    cycles = [
        cycle(1, "2025-09-01"),
        cycle(2, "2025-09-05"),
        cycle(3, "unknown"),
        cycle(1, "2025-09-20"),
    ]
    pages = [
        page(1, "cycles", cycles),
        page(2, "recoveries", [{"cycle_id": cycle_id} for cycle_id in (1, 2, 3, 4)]),
    ]
    ingest(pages, "recoveries", since=at("2025-09-01"), until=at("2025-09-05"))
    assert stored(RECOVERIES, "cycle_id") == [1]
    assert not warehouse.table(CYCLES.table).exists()
    ingest(pages, "cycles", until=at("2025-09-05"))
    assert stored(CYCLES, "id", "start") == [(1, at("2025-09-01"))]


def test_daily_refresh_replaces_only_rows_covered_by_successful_responses(
    ingest, stored
):
    initial_pages = [
        page(
            1,
            "cycles",
            [cycle(1, YESTERDAY), cycle(2, YESTERDAY), cycle(3, EARLIER), cycle(4)],
        ),
        page(2, "cycles", [cycle(5, YESTERDAY)], account_id=2),
        page(3, "recoveries", [{"cycle_id": cycle_id} for cycle_id in (1, 3, 9)]),
        page(4, "sleeps", [{"id": "a", "start": YESTERDAY}]),
    ]
    ingest(initial_pages)
    refresh_pages = [
        make_refresh_page(5, "cycles", [cycle(2, YESTERDAY)]),
        make_refresh_page(6, "recoveries", ""),
        make_refresh_page(7, "sleeps", [], http_status=503),
    ]
    ingest(refresh_pages, daily_refresh=True, since=at("2030-01-01"))
    assert stored(CYCLES, "id") == [2, 3, 4, 5]
    assert stored(RECOVERIES, "cycle_id") == [3, 9]
    assert stored(SLEEPS, "id") == ["a"]


def test_multi_batch_ingest_matches_sequential_ingest_and_is_idempotent(
    spark, ingest, warehouse
):
    today = "2025-09-12T05:00:00Z"
    batches = [
        [
            page(1, "cycles", [cycle(1, YESTERDAY), cycle(2, YESTERDAY)]),
            page(2, "recoveries", [{"cycle_id": 2}]),
        ],
        [
            make_refresh_page(3, "cycles", [cycle(2, YESTERDAY), cycle(3, today)]),
            make_refresh_page(4, "recoveries", [{"cycle_id": 3}]),
        ],
        [
            page(5, "cycles", [cycle(4, today)], 3, daily_refresh=True),
            page(6, "recoveries", [], 3, daily_refresh=True),
        ],
    ]
    resources = ("cycles", "recoveries")
    sequential_warehouse = Warehouse.in_scratch(spark)
    for pages in batches:
        ingest_pages(
            sequential_warehouse,
            make_landed_df(spark, "api_pages", pages),
            resources,
            daily_refresh=True,
        )
    assert values(sequential_warehouse.read(CYCLES.table_name), "id") == [2, 4]
    assert sequential_warehouse.read(RECOVERIES.table_name).isEmpty()
    for _ in range(3):
        ingest(
            [page for pages in batches for page in pages],
            *resources,
            daily_refresh=True
        )
        for table_name in (CYCLES.table_name, RECOVERIES.table_name):
            assert_same_rows(
                warehouse.read(table_name), sequential_warehouse.read(table_name)
            )


@pytest.mark.parametrize(
    "failing", [CYCLES, RECOVERIES], ids=lambda resource: resource.name
)
def test_refresh_can_be_retried_after_partial_failure(
    ingest, stored, monkeypatch, failing
):
    resources = ("cycles", "recoveries")
    ingest(
        [
            page(1, "cycles", [cycle(1, YESTERDAY)]),
            page(2, "recoveries", [{"cycle_id": 1}, {"cycle_id": 2}]),
        ],
        *resources
    )
    # The cycle for recovery 2 first arrives in this refresh, so the refresh must not delete that recovery.
    refresh_pages = [
        make_refresh_page(3, "cycles", [cycle(2, YESTERDAY)]),
        make_refresh_page(4, "recoveries", []),
    ]
    original_switch = Table._switch

    def fail_before_commit(table, *states):
        if table.spec == failing.table:
            raise OSError("stopped")
        original_switch(table, *states)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_switch", fail_before_commit)
        ingest(refresh_pages, *resources, daily_refresh=True)
    assert stored(failing, *failing.key) == {CYCLES: [1], RECOVERIES: [1, 2]}[failing]
    for _ in range(2):
        ingest(refresh_pages, *resources, daily_refresh=True)
        assert (stored(CYCLES, "id"), stored(RECOVERIES, "cycle_id")) == ([2], [2])


def test_refresh_from_page_source_replaces_requested_day(
    spark, warehouse, ingest, stored
):
    requested_windows = []

    def fetch_pages_one_day_late(query):
        requested_windows.append((query.since, query.until))
        return make_landed_df(spark, "api_pages", [page(2, "cycles", [], batch_no=2)])

    ingest([page(1, "cycles", [cycle(1, EARLIER), cycle(2, YESTERDAY)])], "cycles")
    options = {
        "since": at("2020-01-01"),
        "daily_refresh": True,
        "run_time": at("2025-09-11T23:59"),
    }
    ingest_pages(warehouse, fetch_pages_one_day_late, ["cycles"], **options)
    assert requested_windows == [(at("2025-09-10"), at("2025-09-11"))]
    assert stored(CYCLES, "id") == [2]


def test_feed_is_partitioned_by_resource(spark, warehouse, tmp_path):
    pages = [
        page(1, "sleeps", [{"id": "AB"}, {}]),
        page(2, "body", {}),
        page(3, "cycles", [], http_status=401),
    ]
    feed_df = write_feed(
        warehouse, make_landed_df(spark, "api_pages", pages), str(tmp_path / "feed")
    )
    assert values(feed_df, "arrival.seq", "arrival.position", "record_key") == [
        (1, 0, "ab"),
        (1, 1, None),
        (2, 0, None),
    ]
    assert spark.read.parquet(str(tmp_path / "feed" / "resource=sleeps")).count() == 2
    assert values(warehouse.table(QUARANTINE).read(), "reason") == [
        "http status 401",
        "missing id",
    ]
