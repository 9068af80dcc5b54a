"""Shared column expressions, and helpers for adding columns without colliding with the caller's column names."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name` with underscores appended until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns of the same name."""
    name = unique_column_name(df, "_result")
    df = df.withColumn(name, struct_expr)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_lookup_match(
    df: DataFrame, join_keys: dict[str, Column], lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join `lookup_df` and add its non-key columns as the struct column `name`.

    `join_keys` maps lookup column names to expressions on `df`. The join is null-safe, and unmatched rows
    get a null struct. Both sides are read directly from a shuffle so that Spark can split skewed partitions.
    """
    left_key = unique_column_name(df, "_own_key")
    right_key = unique_column_name(df, "_other_key")
    keyed_df = df.withColumn(
        left_key, F.struct(*[expr.alias(field) for field, expr in join_keys.items()])
    )
    value_cols = [column for column in lookup_df.columns if column not in join_keys]
    lookup_df = lookup_df.select(
        F.struct(*join_keys).alias(right_key), F.struct(*value_cols).alias(name)
    )
    return keyed_df.join(lookup_df, F.col(left_key) == F.col(right_key), "left").drop(
        left_key, right_key
    )


def apply_preserving_columns(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `operator`, keeping its output rows and `text` but restoring all other columns from the input."""
    name = unique_column_name(documents, "_before")
    columns = {
        column: F.col("`{}`".format(column.replace("`", "``")))
        for column in documents.columns
    }
    preserved_struct = F.struct(
        *[expr for column, expr in columns.items() if column != "text"]
    )
    result_df = operator(documents.withColumn(name, preserved_struct))
    return result_df.select(
        *[
            column if column == "text" else F.col(name)[column].alias(column)
            for column in columns
        ]
    )
