"""Helpers for counting the rows a job reads from Parquet files."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def count_scanned_rows(job: Callable, path_filter: str = "") -> int:
    """Run `job` and count the rows its write and collect actions scan from paths containing `path_filter`."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_collect = DataFrame.collect

    def instrumented_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(
            plan := writer._df.select("*")._jdf.queryExecution().executedPlan()
        )
        plan.execute().count()
        original_write(writer, path)

    def instrumented_collect(df: DataFrame) -> list:
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", instrumented_write)
        patch.setattr(DataFrame, "collect", instrumented_collect)
        patch.setattr(DataFrame, "count", lambda df: df.groupBy().count().first()[0])
        job()
    scans = [
        scan
        for plan in plans
        for scan in _iter_scan_nodes(plan)
        if path_filter in _first_path(scan)
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _iter_scan_nodes(node) -> Iterator:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _iter_scan_nodes(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_scan_nodes(node.plan())
    elif name.startswith("Scan parquet"):
        yield node
    for subplans in (node.children(), node.subqueries()):
        for index in range(subplans.size()):
            yield from _iter_scan_nodes(subplans.apply(index))


def _first_path(scan) -> str:
    return scan.relation().location().rootPaths().head().toString()
