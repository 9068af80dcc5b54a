"""Compare Spark and DuckDB results, ignoring row and column order."""

import json
import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the landing tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table,
    json_columns: Collection[str] = (),
) -> None:
    """Assert equal column names, types and rows. Doubles are compared with a tolerance, and JSON is normalised."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_types, expected_types = (
        {field.name: _normalize_type(field.type) for field in table.schema}
        for table in tables
    )
    assert actual_types == expected_types

    # Sort by double columns last so that floating-point error does not determine the row order.
    columns = sorted(
        actual_types, key=lambda name: (actual_types[name] == "double", name)
    )
    actual_rows, expected_rows = (
        _sorted_rows(table, columns, json_columns) for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{dict(zip(columns, left))} != {dict(zip(columns, right))}"


def _normalize_type(arrow_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(arrow_type)
        else str(arrow_type).replace("large_", "")
    )


def _sorted_rows(
    table: pa.Table, columns: list[str], json_columns: Collection[str]
) -> list[tuple]:
    def normalize_column(name: str) -> list:
        column = table[name]
        if name in json_columns:
            return [
                json.dumps(json.loads(text, parse_int=float), sort_keys=True)
                for text in column.to_pylist()
            ]
        if pa.types.is_nested(column.type):
            return [repr(value) for value in column.to_pylist()]
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    return sorted(
        zip(*map(normalize_column, columns)),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
