"""Data quality checks: nulls, duplicate keys and referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_table(
    df: DataFrame, unique_key: str, not_null: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run not-null and uniqueness checks in a single scan.

    Returns one row per check: column_name, check_name, rows_checked, failures, passed. A 'not_null' check
    counts one failure per null row, and the 'unique' check one per duplicated non-null value. If `by` is
    given, each group is checked separately.
    """
    null_counts = [
        F.expr(f"count_if(`{name}` IS NULL) AS `{name}`") for name in not_null
    ]
    null_totals = [
        F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in not_null
    ]
    duplicate_count = F.expr("count_if(_key IS NOT NULL AND _rows > 1) AS _repeats")
    checks = [
        *[f"'{name}', 'not_null', `{name}`" for name in not_null],
        f"'{unique_key}', 'unique', _repeats",
    ]
    stack_expr = f"stack({len(checks)}, {', '.join(checks)}) AS (column_name, check_name, failures)"
    return (
        df.groupBy(*by, F.expr(f"`{unique_key}` AS _key"))
        .agg(F.expr("count(*) AS _rows"), *null_counts)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(_rows), 0) AS rows_checked"),
            duplicate_count,
            *null_totals,
        )
        .selectExpr(*by, "rows_checked", stack_expr)
        .selectExpr(
            *by,
            "column_name",
            "check_name",
            "rows_checked",
            "failures",
            "failures = 0 AS passed",
        )
    )


def find_null_violations(df: DataFrame, not_null: Sequence[str]) -> DataFrame:
    """Return the rows that fail a not-null check, with the failing column names in `null_columns`."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in not_null])
    )
    any_null = " OR ".join(f"`{name}` IS NULL" for name in not_null)
    return df.filter(any_null).withColumn("null_columns", null_columns)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null value of `key`, with its count in `occurrences`."""
    return (
        df.dropna(subset=[key])
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null `key` has no matching parent row."""
    return child_df.dropna(subset=[key]).join(parent_df.select(key), key, "anti")
