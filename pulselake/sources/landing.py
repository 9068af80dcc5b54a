"""The landing zone: a folder of Parquet tables that hold source data as received."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.payloads import serialize_payload
from pulselake.functions.times import from_micros
from pulselake.operators.frames import union_all
from pulselake.operators.merge import last_per_key
from pulselake.sources.documents import landed_uploads
from pulselake.sources.resource import Resource, arrival, json_feed
from pulselake.sources.wearable import (
    CYCLE_SCORE_TYPE,
    RECOVERY_SCORE_TYPE,
    SLEEP_SCORE_TYPE,
    WORKOUT_SCORE_TYPE,
)

_DELIVERY_COLUMNS = "seq BIGINT, batch_no INT, received_at TIMESTAMP"
_INTERVAL_COLUMNS = "start_time TIMESTAMP, end_time TIMESTAMP"

SCHEMAS = {
    "api_pages": """page_id BIGINT, batch_no INT, fetched_at TIMESTAMP, fetch_id BIGINT, account_id BIGINT,
        resource STRING, daily_refresh BOOLEAN, page_token STRING, http_status INT, body STRING""",
    "profile_records": f"{_DELIVERY_COLUMNS}, user_id BIGINT, email STRING, first_name STRING, last_name STRING",
    "body_records": f"""{_DELIVERY_COLUMNS}, account_id BIGINT,
        height_meter DOUBLE, weight_kilogram DOUBLE, max_heart_rate DOUBLE""",
    "cycle_records": f"""{_DELIVERY_COLUMNS}, id BIGINT, user_id BIGINT, {_INTERVAL_COLUMNS},
        score_state STRING, score {CYCLE_SCORE_TYPE}""",
    "sleep_records": f"""{_DELIVERY_COLUMNS}, id STRING, cycle_id BIGINT, user_id BIGINT, {_INTERVAL_COLUMNS}, nap BOOLEAN,
        score_state STRING, score {SLEEP_SCORE_TYPE}""",
    "recovery_records": f"""{_DELIVERY_COLUMNS}, cycle_id BIGINT, sleep_id STRING, user_id BIGINT,
        created_at TIMESTAMP, updated_at TIMESTAMP, score_state STRING, score {RECOVERY_SCORE_TYPE}""",
    "workout_records": f"""{_DELIVERY_COLUMNS}, id STRING, v1_id BIGINT, user_id BIGINT, sport_name STRING, {_INTERVAL_COLUMNS},
        score_state STRING, score {WORKOUT_SCORE_TYPE}""",
    "observation_feed": f"{_DELIVERY_COLUMNS}, payload STRING",
    "patient_feed": f"{_DELIVERY_COLUMNS}, payload STRING",
    "lab_files": """file_id BIGINT, batch_no INT, uploaded_at TIMESTAMP, patient_id STRING, file_path STRING,
        metadata STRING, content BINARY""",
    "known_identities": """internal_user_id BIGINT, source_system STRING, source_user_id STRING, email STRING,
        first_name STRING, last_name STRING, first_seen TIMESTAMP, last_seen TIMESTAMP""",
}

# The landing table for each resource's records, excluding those delivered in API pages.
DELIVERY_TABLES = {
    "profile": "profile_records",
    "body": "body_records",
    "cycles": "cycle_records",
    "sleeps": "sleep_records",
    "recoveries": "recovery_records",
    "workouts": "workout_records",
    "observations": "observation_feed",
    "patients": "patient_feed",
}


def payload_feed(df: DataFrame, resource: Resource) -> DataFrame:
    """Build a feed from a landing table that has one JSON `payload` per row."""
    resource_column = F.lit(resource.name).alias("resource")
    return json_feed(
        df.select(resource_column, arrival(), "received_at", F.expr("payload AS raw"))
    )


def decode_landed(df: DataFrame, resource: Resource) -> DataFrame:
    """Convert batch or streaming landed records to the output schema of `Resource.decode`.

    Records that are already typed skip parsing. Their `raw` column is serialized from the typed values,
    and is only computed if a downstream step reads it.
    """
    if "payload" in df.columns:
        return resource.decode(payload_feed(df, resource))
    df = df.withColumnsRenamed({"start_time": "start", "end_time": "end"})
    record_columns = [
        name
        for name in df.columns
        if name not in ("seq", "batch_no", "received_at", "account_id")
    ]
    account_column = (
        "account_id" if "account_id" in df.columns else F.expr("user_id AS account_id")
    )
    typed_df = df.select(
        F.lit(resource.name).alias("resource"),
        arrival(),
        "received_at",
        account_column,
        F.struct(*record_columns).alias("record"),
    )
    return typed_df.withColumns(
        {"raw": serialize_payload("record"), "reason": resource.first_missing()}
    )


@dataclass(frozen=True)
class Landing:
    """Reader for the landing tables at `<folder>/<name>.parquet`, optionally filtered to one batch.

    Attributes:
        batch_no: The batch to read, or None for all batches.
        run_time: The arrival time of that batch's last row.
    """

    spark: SparkSession
    folder: str
    batch_no: int | None = None
    run_time: datetime | None = None

    def table(self, name: str) -> DataFrame:
        """Read a landing table, using its declared schema if it has one."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        df = reader.parquet(f"{self.folder}/{name}.parquet")
        return (
            df
            if self.batch_no is None
            else df.filter(F.col("batch_no") == self.batch_no)
        )

    def uploads(self) -> DataFrame:
        """Return the uploaded lab reports."""
        return landed_uploads(self.table("lab_files"))

    def feed(self, resource: Resource) -> DataFrame:
        """Return the feed for a resource that lands as one JSON payload per row."""
        return payload_feed(self.table(DELIVERY_TABLES[resource.name]), resource)

    def decoded(self, resource: Resource) -> DataFrame:
        """Return all decoded records for a resource, including invalid ones."""
        return decode_landed(self.table(DELIVERY_TABLES[resource.name]), resource)

    def deliveries(
        self, resource: Resource, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return all valid records for a resource, flattened, with the SQL expressions in `extra_columns`."""
        return resource.accepted(self.decoded(resource), extra_columns)

    def current(
        self, resource: Resource, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest valid record per key, as the raw table would hold it, without writing the table."""
        return last_per_key(self.deliveries(resource, extra_columns), resource.key)

    def loads(self, *tables: str) -> list["Landing"]:
        """Return one `Landing` per batch that has rows in any of `tables`, in batch order.

        If all tables are empty, return a single empty batch so that per-batch jobs still create their tables.
        """
        timestamp_columns = {"api_pages": "fetched_at", "lab_files": "uploaded_at"}
        arrivals = union_all(
            self.table(name).select(
                "batch_no",
                F.unix_micros(timestamp_columns.get(name, "received_at")).alias("at"),
            )
            for name in tables
        )
        batches = arrivals.groupBy("batch_no").agg(F.max("at")).collect() or [
            (self.batch_no or 0, 0)
        ]
        return [
            replace(self, batch_no=batch_no, run_time=from_micros(last_arrival))
            for batch_no, last_arrival in sorted(batches)
        ]

    def loads_of(self, resource: Resource) -> list["Landing"]:
        """Return one `Landing` per batch that has records for a resource."""
        return self.loads(DELIVERY_TABLES[resource.name])
