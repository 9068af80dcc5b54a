"""Resource definitions, and the parsing and validation of feeds against them.

A feed has one row per delivery:

    resource     the record type
    arrival      a struct that orders deliveries; later deliveries sort higher
    received_at  the delivery timestamp
    raw          the record as a JSON string
    reason       the rejection reason, or null if the row is valid
    is_record    false for a row that only reports a failed response

Additional columns are passed through and can be referenced by a resource's fields.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from pulselake.functions.payloads import (
    with_pushdown_barrier,
    is_json_object,
    parse_payload,
)
from pulselake.functions.schemas import struct_type
from pulselake.functions.times import parse_instant
from pulselake.storage.layout import Grain, TableSpec

ARRIVAL_TYPE = "STRUCT<batch_no: INT, seq: BIGINT, position: INT>"
INVALID_JSON_REASON = "payload is not a JSON object"


def arrival(seq: str = "seq", position: str = "0") -> Column:
    """Build the `arrival` struct for landed rows: batch number, row sequence number and position within the row."""
    return F.expr(
        f"struct(batch_no, bigint({seq}) AS seq, {position} AS position) AS arrival"
    )


def json_feed(raw_df: DataFrame) -> DataFrame:
    """Build a feed from rows that have `resource`, `arrival`, `received_at` and an unvalidated `raw`."""
    reason = F.when(~is_json_object(F.col("raw")), INVALID_JSON_REASON)
    return raw_df.withColumns({"reason": reason, "is_record": F.lit(True)})


def _valid_raw_or_null() -> Column:
    """Return `raw`, or null for a known malformed payload, which the parser would otherwise partially parse."""
    return F.expr("CASE WHEN reason IS NULL THEN raw END")


class Field(NamedTuple):
    """A raw table column, computed by a SQL expression over the parsed `record` and the feed's columns."""

    name: str
    type: str
    sql: str


class Owner(NamedTuple):
    """The source system of a resource's users, and the field that holds the user id."""

    system: str
    field: str


@dataclass(frozen=True)
class Resource:
    """Ingestion settings for one record type.

    Attributes:
        name: The `resource` value that routes feed rows to this resource.
        schema: DDL of the JSON fields to read. Top-level TIMESTAMP fields are ISO 8601 strings.
        table_name: The raw table, as 'layer.table'.
        key: The fields that identify a record.
        fields: The typed columns of the raw table.
        required: JSON fields or feed columns without which a record is rejected, in reporting order.
        empty_is_missing: Whether an empty string in a required field also counts as missing.
        takes_whole_feed: Whether to match every feed row, regardless of its `resource`.
        summed: Fields that are summed across a key's deliveries instead of being overwritten. Their
            batches must be loaded in order.
        arrival_type: Data type of the feed's `arrival` column.
        day_of: The timestamp field whose UTC date partitions the raw table. If unset, rows are bucketed by key.
        grain: Partition granularity, day or month.
        owner: The source system and user field, for identity resolution.
        bucketed_by: A bucketing column that co-locates undated rows with equal values in one partition.
    """

    name: str
    schema: str
    table_name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    required: tuple[str, ...] = ()
    empty_is_missing: bool = False
    takes_whole_feed: bool = False
    summed: tuple[str, ...] = ()
    arrival_type: str = ARRIVAL_TYPE
    day_of: str | None = None
    grain: Grain = "day"
    owner: Owner | None = None
    bucketed_by: str | None = None

    @property
    def table(self) -> TableSpec:
        """The raw table spec: the typed fields, the full payload, and each key's first and last arrival."""
        columns = [f"`{field.name}` {field.type}" for field in self.fields]
        columns += ["raw STRING", "created_at TIMESTAMP", "updated_at TIMESTAMP"]
        columns += [
            f"first_arrival {self.arrival_type}",
            f"arrival {self.arrival_type}",
        ]
        layout = {
            "day_of": self.day_of,
            "grain": self.grain,
            "bucketed_by": self.bucketed_by,
        }
        # Daily raw partitions are rewritten by successive loads, so use the faster codec.
        codec = "snappy" if self.grain == "day" else "zstd"
        return TableSpec(
            self.table_name, self.key, ", ".join(columns), codec=codec, **layout
        )

    def claims(self) -> Column:
        """Return a predicate that matches this resource's feed rows."""
        return F.lit(True) if self.takes_whole_feed else F.col("resource") == self.name

    def parse(self, raw: Column) -> Column:
        """Parse `raw` into a struct of the declared fields. Timestamps remain strings until `flatten`."""
        struct_fields = [
            (
                StructField(field.name, StringType())
                if field.dataType == TimestampType()
                else field
            )
            for field in struct_type(self.schema)
        ]
        return parse_payload(raw, StructType(struct_fields))

    def first_missing(self, record_col: str = "record") -> Column:
        """Return 'missing <name>' for the first required field without a value, or null if all are present."""
        field_names = struct_type(self.schema).names
        refs = {
            name: f"{record_col}.`{name}`" if name in field_names else f"`{name}`"
            for name in self.required
        }
        null_check = "nullif({}, '') IS NULL" if self.empty_is_missing else "{} IS NULL"
        when_clauses = [
            f"WHEN {null_check.format(ref)} THEN 'missing {name}'"
            for name, ref in refs.items()
        ]
        return F.expr(
            f"CASE {' '.join(when_clauses)} END" if when_clauses else "string(NULL)"
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Filter a feed to this resource, parse `record`, and set `reason` where a required field is missing."""
        rows_df = df.filter(self.claims()).withColumn(
            "record", with_pushdown_barrier(self.parse(_valid_raw_or_null()))
        )
        return rows_df.withColumn("reason", F.coalesce("reason", self.first_missing()))

    def flatten(
        self, decoded_df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Flatten decoded rows into the typed fields, `raw`, `arrival`, `received_at` and any `extra_cols`."""
        timestamp_fields = [
            field.name
            for field in struct_type(self.schema)
            if field.dataType == TimestampType()
        ]
        record_schema = decoded_df.schema["record"].dataType
        if unparsed_fields := [
            name
            for name in timestamp_fields
            if record_schema[name].dataType == StringType()
        ]:
            record_cols = [
                (
                    parse_instant(F.col(f"record.{name}")).alias(name)
                    if name in unparsed_fields
                    else f"record.{name}"
                )
                for name in record_schema.names
            ]
            decoded_df = decoded_df.withColumn("record", F.struct(*record_cols))
        field_exprs = [
            f"try_cast({field.sql} AS {field.type}) AS `{field.name}`"
            for field in self.fields
        ]
        return decoded_df.selectExpr(
            *field_exprs, "raw", "arrival", "received_at", *extra_cols
        )

    def accepted(
        self, decoded_df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid rows, flattened."""
        return self.flatten(decoded_df.filter("reason IS NULL"), extra_cols)


def route_feed(feed_df: DataFrame, resources: Sequence[Resource]) -> DataFrame:
    """Decode a mixed feed in one pass, dropping rows that match none of `resources`.

    Adds `target`, the name of the matching resource, and one `<target>_record` struct per resource.
    """
    target = F.coalesce(
        *[F.when(resource.claims(), resource.name) for resource in resources]
    )
    is_target = {
        resource.name: F.col("target") == resource.name for resource in resources
    }
    records = [
        r.parse(F.when(is_target[r.name], _valid_raw_or_null())).alias(
            f"{r.name}_record"
        )
        for r in resources
    ]
    reasons = [
        F.when(is_target[r.name], r.first_missing(f"{r.name}_record"))
        for r in resources
    ]
    return (
        feed_df.withColumn("target", target)
        .filter("target IS NOT NULL")
        .withColumn("_records", with_pushdown_barrier(F.struct(*records)))
        .selectExpr("* EXCEPT (_records)", "_records.*")
        .withColumn("reason", F.coalesce("reason", *reasons))
    )


def select_resource_rows(routed_df: DataFrame, resource: Resource) -> DataFrame:
    """Select one resource's rows from a routed feed, in the format returned by `Resource.decode`."""
    return routed_df.filter(F.col("target") == resource.name).withColumnRenamed(
        f"{resource.name}_record", "record"
    )
