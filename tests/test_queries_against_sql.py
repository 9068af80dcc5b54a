"""Test that each query with a reference DuckDB statement returns the same rows as that statement."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from pulselake import queries
from tests.comparison import assert_same_rows, run_sql
from tests.odd_landing import write_edge_case_landing

CLOCK_COLUMNS = ("started_at", "finished_at")
JSON_COLUMNS = {"page_envelope_scan": ["raw"], "report_observations": ["payload"]}


def _queries_with_sql() -> dict[str, tuple]:
    pairs = {}
    modules = {
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    }
    for name in sorted(name for name in modules if f"{name}_sql" in modules):
        statements = vars(importlib.import_module(f"{name}_sql"))
        for function_name, function in vars(importlib.import_module(name)).items():
            if (
                getattr(function, "__module__", None) == name
                and function_name.upper() in statements
            ):
                pairs[function_name] = function, statements[function_name.upper()]
    return pairs


QUERY_SQL_PAIRS = _queries_with_sql()


@pytest.fixture(scope="module")
def results(spark, data_root, tmp_path_factory, request):
    """Yield futures of the Spark and DuckDB results for each selected test case.

    Cases run concurrently because Spark is mostly idle on tables this small.
    """
    data_dirs = {"sample": data_root / "sf0.001"}
    for tables, scale in (("odd", 1), ("empty", 0)):
        data_dirs[tables] = tmp_path_factory.mktemp(tables)
        write_edge_case_landing(data_dirs[tables], scale=scale)

    def run_spark_and_duckdb(name: str, tables: str):
        query, sql = QUERY_SQL_PAIRS[name]
        return query(spark, str(data_dirs[tables])).drop(
            *CLOCK_COLUMNS
        ).toArrow(), run_sql(sql, data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_spark_and_duckdb, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"), [*product(QUERY_SQL_PAIRS, ["sample", "odd"])]
)
def test_query_matches_reference_sql(results, name, tables):
    assert_same_rows(
        *results[name, tables].result(), json_columns=JSON_COLUMNS.get(name, ())
    )
