"""Builders for small landing datasets. All people, addresses and results in the tests are synthetic."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pulselake.functions.schemas import struct_type
from pulselake.sources.landing import DELIVERY_TABLES, SCHEMAS, decode_landed
from pulselake.sources.resource import Resource


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(ddl: str, rows: list) -> pa.Table:
    schema = to_arrow_schema(struct_type(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), struct_type(ddl))


def make_landed_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return make_df(spark, SCHEMAS[table], rows)


def write_landing_file(folder: Path, name: str, table: str, rows: list[dict]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), folder / f"{name}.parquet")


def decoded(spark: SparkSession, resource: Resource, rows: list[dict]) -> DataFrame:
    return decode_landed(
        make_landed_df(spark, DELIVERY_TABLES[resource.name], rows), resource
    )


def deliveries(spark: SparkSession, resource: Resource, rows: list[dict]) -> DataFrame:
    return resource.accepted(decoded(spark, resource, rows))


def make_delivery(seq: int, batch_no: int = 1, **fields) -> dict:
    return {
        "seq": seq,
        "batch_no": batch_no,
        "received_at": at(f"2025-09-{batch_no:02d}T12:00"),
        **fields,
    }


def payload(seq: int, content: dict | str | None, batch_no: int = 1) -> dict:
    return make_delivery(
        seq,
        batch_no,
        payload=json.dumps(content) if isinstance(content, dict) else content,
    )


def page(
    page_id: int,
    resource: str,
    body: list | dict | str | None,
    batch_no: int = 1,
    **columns,
) -> dict:
    """Build an API response row, wrapping a list body in `records`. Batch n is fetched on day 10 + n of September."""
    body = {"records": body} if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "batch_no": batch_no,
        "fetched_at": at(f"2025-09-{10 + batch_no}T01:00"),
        "fetch_id": page_id,
        "account_id": 1,
        "resource": resource,
        "daily_refresh": False,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **columns,
    }


def lab_file(file_id: int, content: str | bytes, batch_no: int = 1, **columns) -> dict:
    return {
        "file_id": file_id,
        "batch_no": batch_no,
        "uploaded_at": at(f"2025-09-{batch_no:02d}T08:{file_id % 60:02d}"),
        "file_path": f"report{file_id}.pdf",
        "content": content.encode() if isinstance(content, str) else content,
        **columns,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect the SQL expressions, sorted with nulls first, as tuples, or as scalars for a single column."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
