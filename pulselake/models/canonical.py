"""Canonical layer: fact tables that combine all sources under internal user ids.

Its semantics differ from the marts. A canonical row is the first delivery of its record and is
immutable. Durations are truncated rather than rounded, and stage minutes are rounded rather than
truncated.

Each transformation takes decoded deliveries and returns one candidate row per delivery and fact.
Candidates with a non-null `reason` are rejected.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import elapsed_micros
from pulselake.functions.units import (
    MICROS_PER_MINUTE,
    nearest_minutes,
    to_whole_minutes,
)
from pulselake.models import staging
from pulselake.models.identity import SOURCE_USER_KEY, with_source_user
from pulselake.operators.frames import union_labelled
from pulselake.sources import fhir, wearable
from pulselake.sources.resource import (
    ARRIVAL_TYPE,
    INVALID_JSON_REASON,
    Owner,
    Resource,
)
from pulselake.storage.layout import TableSpec

_ARRIVAL_COLUMNS = ("arrival", "received_at")
_LINEAGE_SCHEMA = f"""raw_source_id STRING, source_system STRING, source_user_id STRING, internal_user_id BIGINT,
    raw STRING, arrival {ARRIVAL_TYPE}, created_at TIMESTAMP"""


def build_fact_candidates(
    staged_df: DataFrame, owner: Owner, reject_reason: Column, *columns: Column | str
) -> DataFrame:
    """Build candidate rows with the given fact columns from staged deliveries whose record id is in `raw_id`."""
    return with_source_user(staged_df, owner).select(
        F.expr("string(raw_id) AS raw_source_id"),
        *SOURCE_USER_KEY,
        *columns,
        "raw",
        *_ARRIVAL_COLUMNS,
        reject_reason.alias("reason"),
    )


def _missing_column_reason(**required_columns: str) -> Column:
    return F.coalesce(
        *[
            F.when(F.isnull(column), f"missing {name}")
            for name, column in required_columns.items()
        ]
    )


def sleep_minutes() -> dict[str, Column]:
    """Return the canonical duration and stage minute columns, derived from timestamps and stage milliseconds."""
    stage_minutes = {
        f"{stage}_minutes": nearest_minutes(F.col(millis_col))
        for stage, millis_col in staging.STAGE_MILLIS.items()
    }
    return {
        "duration_minutes": to_whole_minutes(
            elapsed_micros("start_time", "end_time"), MICROS_PER_MINUTE
        ),
        **stage_minutes,
    }


def sleep_sessions(decoded: DataFrame) -> DataFrame:
    """Build one session candidate per sleep record. The id, user and start time are required."""
    passthrough_columns = [*_ARRIVAL_COLUMNS, *staging.STAGE_MILLIS.values()]
    return build_fact_candidates(
        staging.stage_sleeps(wearable.SLEEPS.flatten(decoded), passthrough_columns),
        wearable.WEARABLE_USER,
        _missing_column_reason(id="raw_id", user_id="user_id", start="start_time"),
        "start_time",
        "end_time",
        "efficiency_pct",
        "respiratory_rate",
        *[minutes.alias(name) for name, minutes in sleep_minutes().items()],
    )


def workouts(decoded: DataFrame) -> DataFrame:
    """Build one candidate per workout. The id, user and start time are required. Energy stays in kilojoules."""
    staged_df = staging.stage_workouts(
        wearable.WORKOUTS.flatten(decoded), _ARRIVAL_COLUMNS
    )
    fact_columns = [
        name
        for name in staged_df.columns
        if name not in ("raw_id", "user_id", "raw", *_ARRIVAL_COLUMNS)
    ]
    reject_reason = _missing_column_reason(
        id="raw_id", user_id="user_id", start="start_time"
    )
    return build_fact_candidates(
        staged_df, wearable.WEARABLE_USER, reject_reason, *fact_columns
    )


def respiratory_vitals(decoded: DataFrame) -> DataFrame:
    """Extract each valid sleep's respiratory rate, timestamped at its start. Zero means not measured and is dropped."""
    measured_df = sleep_sessions(decoded).filter(
        "reason IS NULL AND respiratory_rate <> 0"
    )
    return measured_df.selectExpr(
        "raw_source_id",
        *SOURCE_USER_KEY,
        "start_time AS recorded_at",
        "'respiratory_rate' AS type",
        "respiratory_rate AS value_num",
        "'breaths/min' AS unit",
        "raw",
        *_ARRIVAL_COLUMNS,
        "reason",
    )


def recovery_vitals(decoded: DataFrame) -> DataFrame:
    """Build one candidate per non-null recovery vital, including zeros. A null timestamp defaults to `received_at`."""
    staged_df = staging.stage_recoveries(
        wearable.RECOVERIES.flatten(decoded), _ARRIVAL_COLUMNS
    )
    return build_fact_candidates(
        staging.unpivot_vitals(staged_df),
        wearable.WEARABLE_USER,
        _missing_column_reason(cycle_id="raw_id", user_id="user_id"),
        F.expr("coalesce(measure_time, received_at) AS recorded_at"),
        F.expr("metric AS type"),
        F.expr("value AS value_num"),
        "unit",
    )


def lab_results(decoded: DataFrame) -> DataFrame:
    """Build one lab result candidate per observation. The patient is required.

    Unlike in the raw table, an empty quantity is treated as missing, a missing display falls back to
    the code's text, and an observation without an id is kept and keyed by its `arrival`.
    """
    flattened_df = fhir.OBSERVATIONS.flatten(decoded, ["record", "reason"])
    is_quantity_missing = """record.valueQuantity IS NULL
        OR (value_num IS NULL AND unit IS NULL AND get_json_object(raw, '$.valueQuantity') = '{}')"""
    test_name_expr = "coalesce(nullif(test_name, ''), record.code.text)"
    return build_fact_candidates(
        staging.stage_observations(
            flattened_df, [*_ARRIVAL_COLUMNS, "record", "reason"]
        ),
        fhir.LAB_PATIENT,
        F.when(F.col("reason") == INVALID_JSON_REASON, INVALID_JSON_REASON).otherwise(
            _missing_column_reason(patient="patient_id")
        ),
        F.expr(
            "coalesce('id:' || raw_id, 'delivery:' || to_json(arrival)) AS result_key"
        ),
        F.expr("code AS loinc_code"),
        F.expr(
            f"CASE WHEN size(record.code.coding) > 0 THEN {test_name_expr} END AS test_name"
        ),
        "collected_at",
        "value_num",
        F.expr(
            f"CASE WHEN {is_quantity_missing} THEN {fhir.TEXT_VALUE_SQL} END AS value_text"
        ),
        "unit",
        "reference_low",
        "reference_high",
        "abnormal_flag",
    )


@dataclass(frozen=True, eq=False)
class Fact:
    """Definition of a canonical fact table and the transformation for each of its source resources.

    Attributes:
        several_per_delivery: Whether one delivery produces multiple rows that share its raw payload.
    """

    name: str
    key: tuple[str, ...]
    columns: str
    time_column: str
    contributors: Mapping[Resource, Callable[[DataFrame], DataFrame]]
    several_per_delivery: bool = False

    @property
    def table(self) -> TableSpec:
        """The table spec, with the fact columns and lineage columns."""
        layout = {
            "day_of": self.time_column,
            "grain": "month",
            "sought_by": self.key[0],
        }
        return TableSpec(
            f"unified.{self.name}",
            ("source_system", *self.key),
            f"{_LINEAGE_SCHEMA}, {self.columns}",
            **layout,
        )

    def draws_on(self, resources: Collection[Resource]) -> bool:
        """Return whether this table depends on any of the given resources."""
        return any(resource in resources for resource in self.contributors)

    def offers(self, decoded: Mapping[Resource, DataFrame]) -> DataFrame:
        """Union the candidate rows from all available source resources, labelled by `resource`."""
        sources = [resource for resource in self.contributors if resource in decoded]
        return union_labelled(
            {r.name: self.contributors[r](decoded[r]) for r in sources}, "resource"
        )


SLEEP_SESSIONS = Fact(
    name="sleep_sessions",
    key=("raw_source_id",),
    columns="""start_time TIMESTAMP, end_time TIMESTAMP, duration_minutes INT, efficiency_pct DOUBLE,
        respiratory_rate DOUBLE, rem_minutes INT, deep_minutes INT, light_minutes INT, awake_minutes INT""",
    time_column="start_time",
    contributors={wearable.SLEEPS: sleep_sessions},
)
WORKOUTS = Fact(
    name="workouts",
    key=("raw_source_id",),
    columns="""start_time TIMESTAMP, end_time TIMESTAMP, sport STRING, average_hr INT, max_hr INT, strain DOUBLE,
        energy_kj DOUBLE, distance_m DOUBLE, altitude_gain_m DOUBLE, altitude_change_m DOUBLE""",
    time_column="start_time",
    contributors={wearable.WORKOUTS: workouts},
)
VITALS = Fact(
    name="biometrics_vitals",
    key=("raw_source_id", "type"),
    columns="""recorded_at TIMESTAMP, type STRING, value_num DOUBLE, unit STRING,
        value_text STRING, quality_flags ARRAY<STRING>""",
    time_column="recorded_at",
    contributors={
        wearable.SLEEPS: respiratory_vitals,
        wearable.RECOVERIES: recovery_vitals,
    },
    several_per_delivery=True,
)
LAB_RESULTS = Fact(
    name="lab_results",
    key=("result_key",),
    columns="""result_key STRING, loinc_code STRING, test_name STRING, collected_at TIMESTAMP, value_num DOUBLE,
        value_text STRING, unit STRING, reference_low DOUBLE, reference_high DOUBLE, abnormal_flag STRING""",
    time_column="collected_at",
    contributors={fhir.OBSERVATIONS: lab_results},
)
FACTS = (SLEEP_SESSIONS, WORKOUTS, VITALS, LAB_RESULTS)
