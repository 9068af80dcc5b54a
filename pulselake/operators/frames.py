"""Union and row count helpers for DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like `union_all`, but prepend a `label_col` column holding each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return each DataFrame's name in `label_col` and row count in `count_col`, including empty DataFrames."""
    return union_labelled(
        {name: df.agg(F.count("*").alias(count_col)) for name, df in dfs.items()},
        label_col,
    )
