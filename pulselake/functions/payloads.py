"""JSON payload parsing and serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from pulselake.functions.schemas import struct_type

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


def parse_strict_json_object(text: Column, ddl: str = "") -> Column:
    """Parse the fields declared in `ddl`. Return null unless `text` is exactly one JSON object with matching types.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is
    wrapped in an array and followed by a sentinel that the parser must reach. The sentinel is the
    text's own hash, so the text cannot contain it.
    """
    digest = F.hex(F.xxhash64(text))
    wrapped = F.concat(F.lit('{"all":['), text, F.lit(',{"":"'), digest, F.lit('"}]}'))
    element_type = StructType(
        [*(struct_type(ddl) if ddl else []), StructField("", StringType())]
    )
    schema = (
        StructType().add("all", ArrayType(element_type)).add("broken", StringType())
    )
    parsed = F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    )

    def unwrap_if_valid(result: Column) -> Column:
        is_valid = (
            result["broken"].isNull()
            & (F.size(result["all"]) == 2)
            & (F.get(result["all"], 1)[""] == digest)
        )
        return F.when(
            is_valid,
            F.get(result["all"], 0).dropFields("") if ddl else F.get(result["all"], 0),
        )

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def is_json_object(text: Column) -> Column:
    """Return true if `text` is exactly one valid JSON object, and false otherwise (including for null)."""
    return parse_strict_json_object(text).isNotNull()


def parse_payload(text: Column, schema: str | DataType) -> Column:
    """Parse a JSON string with `schema`. Fields with a type mismatch become null; the rest are preserved."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def serialize_payload(record: Column | str) -> Column:
    """Serialize a struct to JSON with explicit nulls and UTC timestamps at microsecond precision."""
    return F.to_json(record, _LOSSLESS_JSON_OPTIONS)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the expression, which would reparse
    a payload for every field the filter references. It does not push filters through a generator.
    """
    return F.explode(F.array(expr))
