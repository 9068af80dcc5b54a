"""Test that daily refreshes match in-order loading when batches are reordered, replayed, interrupted or reset."""

import json
import random
from functools import partial
from itertools import permutations

import pytest

from pulselake.models.refreshes import CYCLE_HISTORY, REFRESH_MARKS, withdrawn_table
from pulselake.plans.activity import REFRESH_STATE_TABLES, read_withdrawn_records
from pulselake.plans.load import QUARANTINE
from pulselake.plans.wearable import ingest_pages
from pulselake.session import run_concurrently
from pulselake.sources.wearable import CYCLES, RECOVERIES, SLEEPS
from pulselake.storage.warehouse import Table, Warehouse
from tests.builders import at, make_landed_df, page, values
from tests.comparison import assert_same_rows
from tests.scans import count_scanned_rows

RESOURCE_NAMES = ["cycles", "recoveries"]


def cycle(cycle_id: int, day: int | None) -> dict:
    return {"id": cycle_id, "user_id": 1, "start": day and f"2025-09-{day}T05:00:00Z"}


def recoveries(*cycle_ids: int) -> list[dict]:
    return [{"cycle_id": cycle_id} for cycle_id in cycle_ids]


def make_refresh_page(
    page_id: int, resource: str, records: list, batch_no: int, day: int, **columns
) -> dict:
    next_day = at(f"2025-09-{day + 1}")
    return page(
        page_id,
        resource,
        records,
        batch_no,
        daily_refresh=True,
        fetched_at=next_day,
        **columns,
    )


# Batch 2 deletes cycle 1, so its recovery has no matching cycle in batch 3. Batch 2 also moves cycle 2 into the day
# that batch 3 refreshes, and cycle 3 out of it. Cycle 4 first appears in batch 2, and batch 3 reinserts cycle 5.
OVERLAPPING_PAGES = [
    page(1, "cycles", [cycle(1, 12), cycle(2, 10), cycle(5, 12)]),
    page(2, "cycles", [cycle(3, 12)], account_id=2),
    page(3, "recoveries", recoveries(1, 2, 3, 4, 5, 9)),
    make_refresh_page(
        4, "cycles", [cycle(2, 12), cycle(3, 10), cycle(4, 12)], 2, day=12
    ),
    make_refresh_page(5, "cycles", [cycle(5, 12)], 3, day=12),
    make_refresh_page(6, "recoveries", [], 3, day=12),
]


def apply(warehouse: Warehouse, pages: list[dict], *batches: int) -> Warehouse:
    pages_df = make_landed_df(warehouse.spark, "api_pages", pages)
    for batch_no in batches:
        ingest_pages(
            warehouse, pages_df, RESOURCE_NAMES, daily_refresh=True, batches=[batch_no]
        )
    return warehouse


def stored_pages(warehouse: Warehouse) -> list[dict]:
    """Map each stored key to its source page ID, with one dict for cycles and one for recoveries."""
    return [
        dict(values(warehouse.table(r.table).read(), r.key[0], "arrival.seq"))
        for r in (CYCLES, RECOVERIES)
    ]


def reference_sequential_load(pages: list[dict]) -> list[dict]:
    """Compute the expected `stored_pages` result in plain Python, deleting and upserting in batch order."""
    tables = {name: {} for name in RESOURCE_NAMES}
    for batch_no in sorted({page["batch_no"] for page in pages}):
        batch_pages = [
            page
            for page in pages
            if page["batch_no"] == batch_no and page["http_status"] == 200
        ]
        cycle_days = {key: day for key, (_, _, day) in tables["cycles"].items()}
        for response in (page for page in batch_pages if page["daily_refresh"]):
            scope, table = (
                response["account_id"],
                response["fetched_at"].day - 1,
            ), tables[response["resource"]]
            for key in [
                key
                for key, (_, account, _) in table.items()
                if (account, cycle_days.get(key)) == scope
            ]:
                del table[key]
        for response in batch_pages:
            for record in json.loads(response["body"])["records"]:
                version = (
                    response["page_id"],
                    response["account_id"],
                    record.get("start") and int(record["start"][8:10]),
                )
                tables[response["resource"]][
                    record.get("id", record.get("cycle_id"))
                ] = version
    return [
        {key: page_id for key, (page_id, _, _) in table.items()}
        for table in tables.values()
    ]


def test_all_batch_orders_produce_identical_tables(spark):
    runs = [
        partial(apply, Warehouse.in_scratch(spark), OVERLAPPING_PAGES, *order)
        for order in permutations([1, 2, 3])
    ]
    in_order, *others = run_concurrently(spark, runs)
    assert (
        stored_pages(in_order)
        == [{3: 4, 5: 5}, {1: 3, 3: 3, 5: 3, 9: 3}]
        == reference_sequential_load(OVERLAPPING_PAGES)
    )
    assert values(read_withdrawn_records(in_order, CYCLES), "id") == [1, 2, 4]
    assert values(read_withdrawn_records(in_order, RECOVERIES), "cycle_id") == [2, 4]
    for spec in (CYCLES.table, RECOVERIES.table, *REFRESH_STATE_TABLES):
        expected = in_order.table(spec).read().toArrow()
        for other in others:
            assert_same_rows(other.table(spec).read(), expected)


def test_shuffled_and_replayed_random_batches_match_sequential_load(spark):
    def run_trial(seed: int) -> tuple:
        rng, pages = random.Random(seed), []
        for page_id in range(48):
            keys, resource = rng.sample(range(120), 9), rng.choice(RESOURCE_NAMES)
            cycles = [cycle(key, rng.choice([11, 12, 13, None])) for key in keys]
            columns = {
                "account_id": rng.randrange(2),
                "http_status": rng.choice([200] * 7 + [503]),
            }
            records = cycles if resource == "cycles" else recoveries(*keys)
            day = rng.choice([11, 12, 13])
            response = make_refresh_page(
                page_id, resource, records, page_id // 12, day, **columns
            )
            pages.append(response | {"daily_refresh": rng.random() < 0.5})
        warehouse = apply(
            Warehouse.in_scratch(spark),
            pages,
            *rng.sample(range(4), 4),
            rng.randrange(4),
        )
        return stored_pages(warehouse), reference_sequential_load(pages)

    for actual, expected in run_concurrently(
        spark, [partial(run_trial, seed) for seed in range(3)]
    ):
        assert actual == expected


def test_backfill_without_refresh_does_not_restore_deleted_records(spark, warehouse):
    apply(warehouse, OVERLAPPING_PAGES, 2, 3)
    ingest_pages(
        warehouse, make_landed_df(spark, "api_pages", OVERLAPPING_PAGES), RESOURCE_NAMES
    )
    assert stored_pages(warehouse) == reference_sequential_load(OVERLAPPING_PAGES)


def test_late_batch_can_be_retried_after_any_write_fails(spark, monkeypatch):
    specs = [
        CYCLES.table,
        RECOVERIES.table,
        *map(withdrawn_table, (CYCLES, RECOVERIES)),
        REFRESH_MARKS,
        CYCLE_HISTORY,
    ]
    original_switch = Table._switch
    failing_locations = set()

    def fail_switch_once(table, *states):
        if table.location in failing_locations:
            failing_locations.remove(table.location)
            raise OSError("stopped")
        original_switch(table, *states)

    def run_trial(spec) -> tuple:
        warehouse = apply(Warehouse.in_scratch(spark), OVERLAPPING_PAGES, 1, 3)
        failing_locations.add(warehouse.table(spec).location)
        with pytest.raises(OSError, match="stopped"):
            apply(warehouse, OVERLAPPING_PAGES, 2)
        return stored_pages(apply(warehouse, OVERLAPPING_PAGES, 2)), values(
            read_withdrawn_records(warehouse, RECOVERIES), "cycle_id"
        )

    monkeypatch.setattr(Table, "_switch", fail_switch_once)
    results = run_concurrently(spark, [partial(run_trial, spec) for spec in specs])
    assert results == [(reference_sequential_load(OVERLAPPING_PAGES), [2, 4])] * len(
        specs
    )


def test_backfill_scans_records_a_bounded_number_of_times(warehouse):
    cycle_ids = range(100, 600)
    history = [
        page(1, "cycles", [cycle(n, 10) for n in cycle_ids]),
        page(2, "recoveries", [*recoveries(*cycle_ids), {}]),
    ]
    pages = [
        *history,
        make_refresh_page(3, "cycles", [cycle(1, 12)], 2, day=12),
        make_refresh_page(4, "recoveries", [], 2, day=12),
    ]
    apply(warehouse, pages, 2)
    assert count_scanned_rows(partial(apply, warehouse, pages, 1)) < 9 * 2 * len(
        cycle_ids
    )
    assert stored_pages(warehouse) == [
        {1: 3} | dict.fromkeys(cycle_ids, 1),
        dict.fromkeys(cycle_ids, 2),
    ]
    assert values(warehouse.table(QUARANTINE).read(), "reason") == ["missing cycle_id"]


def test_late_and_replayed_batches_handle_duplicate_null_account_and_empty_pages(
    warehouse,
):
    pages = [
        *[
            page(
                1,
                "cycles",
                [cycle(1, 12), cycle(1, 12), cycle(2, None), {"user_id": 1}],
                account_id=None,
            )
        ]
        * 2,
        page(2, "recoveries", recoveries(1, 2, 2), account_id=None),
        page(3, "cycles", None),
        make_refresh_page(4, "cycles", [], 2, day=12, account_id=None),
        make_refresh_page(5, "recoveries", [], 2, day=12, account_id=None),
    ]
    assert stored_pages(apply(warehouse, pages, 2, 1, 1)) == [{2: 1}, {2: 2}]
    assert values(read_withdrawn_records(warehouse, CYCLES), "id") == [1]
    assert values(read_withdrawn_records(warehouse, RECOVERIES), "cycle_id") == [1]
    assert values(
        warehouse.table(CYCLE_HISTORY).read(), "cycle_id", "arrival.position"
    ) == [(1, 1), (2, 2)]
    assert values(warehouse.table(QUARANTINE).read(), "reason") == [
        "missing body",
        "missing id",
        "missing id",
    ]
