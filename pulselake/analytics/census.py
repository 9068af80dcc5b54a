"""Profile the fields in JSON payloads to detect new or disappearing ones before adding columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import union_all
from pulselake.storage.scratch import Scratch

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches a field name, string value or number. The groups capture the field name and the string's quotes.
_TOKEN = rf'("{_STRING_BODY}"\s*:)[-+.\deE]*+|("){_STRING_BODY}(")|[-\d][-+.\deE]*+'
_JSON_TYPE = """CASE left(text, 1)
    WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
END"""


def profile_json_fields(feed: DataFrame) -> DataFrame:
    """Return the occurrence count and the first and last batch per resource, field path and JSON type.

    Nested objects are traversed to any depth; arrays are counted but not expanded. Records that differ
    only in their values are aggregated first, then one sample of each shape is flattened level by level.
    """
    scratch = Scratch(feed.sparkSession)
    objects = (
        feed.filter("is_record")
        .selectExpr(
            "resource", "raw", "1 AS occurrences", "arrival.batch_no AS first_batch"
        )
        .withColumn("last_batch", F.col("first_batch"))
        .groupBy("resource", F.regexp_replace("raw", _TOKEN, "$1$2$3").alias("shape"))
        .agg(F.min("raw").alias("object"), *_occurrence_aggregates())
        .withColumn("path", F.expr("string(NULL)"))
    )
    levels = []
    while not levels or not objects.isEmpty():
        levels.append(scratch.keep(_explode_json_fields(objects)))
        objects = levels[-1].filter("object IS NOT NULL")
    return (
        union_all(levels)
        .groupBy("resource", "path", "json_type")
        .agg(*_occurrence_aggregates())
    )


def _occurrence_aggregates() -> list[Column]:
    return [
        F.sum("occurrences").alias("occurrences"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    ]


def _explode_json_fields(objects: DataFrame) -> DataFrame:
    """Explode each `object` into one row per field. The output `object` is set only for nested objects."""
    return (
        objects.selectExpr(
            "*", "explode(try_cast(try_parse_json(object) AS MAP<STRING, VARIANT>))"
        )
        .withColumn("text", F.to_json("value"))
        .selectExpr(
            "resource",
            "concat_ws('.', path, key) AS path",
            f"{_JSON_TYPE} AS json_type",
            "CASE WHEN startswith(text, '{') THEN text END AS object",
            "occurrences",
            "first_batch",
            "last_batch",
        )
    )
