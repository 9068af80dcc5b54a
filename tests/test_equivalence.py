"""Tests that table contents do not depend on how the input is batched or how often a batch is replayed."""

import random

import pytest

from pulselake.operators.merge import upsert_latest
from pulselake.plans.canonical import load_canonical_tables, build_mixed_feed
from pulselake.plans.documents import store_documents
from pulselake.plans.wearable import ingest_pages
from pulselake.queries.shared import create_seeded_warehouse
from pulselake.session import run_concurrently
from pulselake.sources.landing import Landing
from pulselake.sources.wearable import SLEEPS
from pulselake.storage.layout import TableSpec
from pulselake.storage.warehouse import Warehouse
from tests.builders import make_df, values
from tests.comparison import assert_same_rows
from tests.odd_landing import write_edge_case_landing

JOBS = {
    "wearable": (
        "api_pages",
        lambda warehouse, load: ingest_pages(warehouse, load.table("api_pages")),
    ),
    "canonical": (
        "api_pages",
        lambda warehouse, load: load_canonical_tables(
            warehouse, build_mixed_feed(load)
        ),
    ),
    "documents": (
        "lab_files",
        lambda warehouse, load: store_documents(warehouse, load.uploads()),
    ),
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> Landing:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_landing(folder, seed=3)
    return Landing(spark, str(folder))


@pytest.mark.parametrize("name", JOBS)
def test_incremental_loads_with_replay_match_full_load(spark, landing, name):
    source_table, job = JOBS[name]

    def run_loads(loads: list[Landing]) -> Warehouse:
        warehouse = create_seeded_warehouse(landing)
        for load in loads:
            job(warehouse, load)
        return warehouse

    loads = landing.loads(source_table)
    incremental, full = run_concurrently(
        spark, [lambda: run_loads([*loads, loads[0]]), lambda: run_loads([landing])]
    )
    assert incremental.table_names() == full.table_names()
    for table_name in set(full.table_names()) - {"meta.load_log"}:
        assert_same_rows(
            incremental.read(table_name).drop("stored_in"),
            full.read(table_name).drop("stored_in"),
        )


def test_upserts_are_order_independent(spark, landing, warehouse):
    records_df = landing.deliveries(SLEEPS)
    incremental_table = warehouse.table(SLEEPS.table)
    full_table = Warehouse.in_scratch(spark).table(SLEEPS.table)
    for bucket in range(3):
        batch_df = records_df.filter(f"pmod(hash(arrival), 3) = {bucket}")
        upsert_latest(incremental_table, batch_df)
    upsert_latest(full_table, records_df.repartition(7))
    assert_same_rows(incremental_table.read(), full_table.read())


def test_table_matches_in_memory_model_under_random_writes(spark, warehouse):
    rng, expected = random.Random(0), []
    table = warehouse.table(TableSpec("layer.things", ("k",), "k INT, v INT"))
    for step in range(14):
        rows = [(rng.randrange(6), step) for _ in range(rng.randrange(4))]
        batch_df = make_df(spark, "k INT, v INT", rows)
        unmatched = [row for row in expected if row[0] not in dict(rows)]
        operations = [
            (table.append, expected + rows),
            (table.merge, unmatched + rows),
            (table.delete, unmatched),
        ]
        write, expected = rng.choice(operations)
        write(batch_df)
        assert values(table.read()) == sorted(expected)
