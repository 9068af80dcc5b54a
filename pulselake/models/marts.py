"""The four analyst-facing data marts. They reflect the latest version of each record."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.numbers import number_text
from pulselake.functions.text import surrogate_key
from pulselake.functions.times import elapsed_micros, instant_text
from pulselake.functions.units import to_kilocalories, minutes_of_rounded_seconds
from pulselake.models import staging
from pulselake.sources import fhir, wearable
from pulselake.sources.resource import Resource
from pulselake.storage.layout import TableSpec


def sleep_sessions(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per sleep session, with its duration and minutes per sleep stage."""
    return staged.select(
        F.expr("raw_id AS sleep_id"),
        "user_id",
        "start_time",
        "end_time",
        minutes_of_rounded_seconds(elapsed_micros("start_time", "end_time")).alias(
            "duration_minutes"
        ),
        "efficiency_pct",
        "respiratory_rate",
        *[f"{stage}_minutes" for stage in staging.STAGE_MILLIS],
        "raw",
        *keep,
    )


def workouts(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per workout, with calories and heart rates."""
    return staged.select(
        F.expr("raw_id AS workout_id"),
        "user_id",
        "start_time",
        "end_time",
        "sport",
        to_kilocalories(F.col("energy_kj")).alias("calories"),
        F.expr("average_hr AS avg_heart_rate"),
        F.expr("max_hr AS max_heart_rate"),
        "raw",
        *keep,
    )


def vitals(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return up to five measurements per recovery, keyed by user, metric and timestamp."""
    formatted_df = staged.withColumn("_time_text", instant_text("measure_time"))
    return staging.unpivot_vitals(formatted_df).select(
        surrogate_key(F.col("user_id"), F.col("metric"), F.col("_time_text")).alias(
            "vital_key"
        ),
        "user_id",
        "measure_time",
        "metric",
        "value",
        "unit",
        F.lit(wearable.WEARABLE).alias("source"),
        *keep,
    )


def lab_results(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per observation, keyed by patient, timestamp and code, with its value as text."""
    null_placeholder = F.lit("na")
    key = surrogate_key(
        F.col("patient_id"),
        F.coalesce(instant_text("collected_at"), null_placeholder),
        F.coalesce("code", null_placeholder),
    )
    return staged.select(
        key.alias("lab_result_key"),
        F.expr("patient_id AS user_id"),
        "collected_at",
        "code",
        "test_name",
        F.coalesce(number_text(F.col("value_num")), "value_text").alias("value_text"),
        "unit",
        "reference_low",
        "reference_high",
        "abnormal_flag",
        *keep,
    )


@dataclass(frozen=True)
class Mart:
    """Definition of a mart: its transformations, incremental load settings and data quality checks.

    Attributes:
        source: The resource whose raw table feeds the mart.
        stage: Transforms the raw table into the staging view.
        model: Transforms the staging view into mart rows.
        key: Key column, expected to be unique and non-null. The checks report violations.
        time_column: High-water mark column, present in both the staging view and the mart.
        not_null: Additional columns expected to be non-null.
        hashed_key: Whether the key is a hash of the timestamp and other values, which different records may share.
        undated_at_run_time: Whether null timestamps default to the run time.
    """

    name: str
    source: Resource
    stage: Callable[[DataFrame], DataFrame]
    model: Callable[[DataFrame], DataFrame]
    key: str
    time_column: str
    not_null: tuple[str, ...]
    hashed_key: bool = False
    undated_at_run_time: bool = False

    @property
    def table(self) -> TableSpec:
        """The mart's table spec. The schema comes from the model and the partition granularity from the source."""
        layout = {
            "day_of": self.time_column,
            "key_fixes_day": self.hashed_key,
            "grain": self.source.grain,
        }
        return TableSpec(f"marts.{self.name}", (self.key,), **layout)

    @property
    def view_name(self) -> str:
        """The SQL name of the staging view."""
        return f"staging_{self.source.name}"

    def rows(
        self, staged: DataFrame, run_time: datetime, for_time_filter: bool = False
    ) -> DataFrame:
        """Build the mart's rows from a staging view.

        With `for_time_filter`, null timestamps are filled in a separate union branch, so that a downstream
        time filter is pushed down to the scan. A `coalesce` would prevent predicate pushdown.
        """
        if not self.undated_at_run_time:
            return self.model(staged)
        event_time = F.col(self.time_column)
        if not for_time_filter:
            return self.model(
                staged.withColumn(
                    self.time_column, F.coalesce(event_time, F.lit(run_time))
                )
            )
        undated_df = staged.filter(event_time.isNull()).withColumn(
            self.time_column, F.lit(run_time)
        )
        return self.model(staged.filter(event_time.isNotNull()).unionByName(undated_df))


SLEEP_SESSIONS = Mart(
    name="sleep_sessions",
    source=wearable.SLEEPS,
    stage=staging.stage_sleeps,
    model=sleep_sessions,
    key="sleep_id",
    time_column="start_time",
    not_null=("user_id", "start_time"),
)
WORKOUTS = Mart(
    name="workouts",
    source=wearable.WORKOUTS,
    stage=staging.stage_workouts,
    model=workouts,
    key="workout_id",
    time_column="start_time",
    not_null=("user_id", "start_time"),
)
VITALS = Mart(
    name="vitals",
    source=wearable.RECOVERIES,
    stage=staging.stage_recoveries,
    model=vitals,
    key="vital_key",
    time_column="measure_time",
    not_null=("metric", "measure_time"),
    hashed_key=True,
    undated_at_run_time=True,
)
LAB_RESULTS = Mart(
    name="lab_results",
    source=fhir.OBSERVATIONS,
    stage=staging.stage_observations,
    model=lab_results,
    key="lab_result_key",
    time_column="collected_at",
    not_null=("user_id", "collected_at"),
    hashed_key=True,
)
MARTS = (SLEEP_SESSIONS, WORKOUTS, VITALS, LAB_RESULTS)
