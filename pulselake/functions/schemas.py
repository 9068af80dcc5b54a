"""Helpers for DDL schemas and SQL column lists."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql.types import StructType


@cache
def struct_type(ddl: str) -> StructType:
    """Parse a DDL string into a schema. The result is cached, so callers must not mutate it."""
    return StructType.fromDDL(ddl)


def column_list(names: Iterable[str]) -> str:
    """Format column names as a backtick-quoted, comma-separated list for use in SQL."""
    return ", ".join(f"`{name}`" for name in names)
