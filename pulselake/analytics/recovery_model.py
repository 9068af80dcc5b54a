"""Predict the morning recovery score from the previous night's sleep and prior strain."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.analytics.sleep import SLEEP_NEED_COLUMNS
from pulselake.functions.times import shift_timestamp
from pulselake.models.staging import STAGE_MILLIS
from pulselake.operators.lookup import lookup_join
from pulselake.operators.temporal import as_of_join
from pulselake.storage.scratch import Scratch

# Avoid leakage: a cycle that began this recently may be the one the sleep starts, whose strain is not yet known.
STRAIN_LAG = timedelta(hours=12, microseconds=1)
_MILLIS_PER_DAY = 86_400_000
_DURATIONS = (
    "sleep_stage_total_in_bed_time_milli",
    *STAGE_MILLIS.values(),
    *SLEEP_NEED_COLUMNS,
)
# Maximum plausible magnitude of each feature. Values beyond it are clipped.
_FEATURE_LIMITS = {
    **dict.fromkeys(_DURATIONS, _MILLIS_PER_DAY),
    "sleep_efficiency_percentage": 100,
    "sleep_performance_percentage": 100,
    "sleep_stage_disturbance_count": 100,
    "earlier_strain": 21,
}


@dataclass(frozen=True)
class RecoveryForecast:
    """Predictions for all examples, with the test RMSE of the model and of a training-mean baseline."""

    predictions: DataFrame
    test_rmse: float | None
    baseline_rmse: float | None


def predict_recovery(
    recoveries: DataFrame, sleeps: DataFrame, cycles: DataFrame, test_start: datetime
) -> RecoveryForecast:
    """Fit a ridge regression on the nights before `test_start`, and predict every scored recovery.

    The normal equation solver needs one pass over the examples. Recovery scores are never used as features.
    """
    examples = Scratch(recoveries.sparkSession).keep(
        _build_examples(recoveries, sleeps, cycles, test_start)
    )
    examples = examples.withColumn("features", array_to_vector(F.col("inputs")))
    train_df = examples.filter("NOT is_test")
    train_mean = train_df.agg(F.avg("actual")).first()[0]
    if train_mean is None:
        null_predictions = examples.selectExpr(
            "cycle_id", "is_test", "actual", "double(NULL) AS predicted"
        )
        return RecoveryForecast(null_predictions, None, None)

    model = LinearRegression(labelCol="actual", regParam=0.1, solver="normal").fit(
        train_df
    )
    predictions = model.transform(examples).selectExpr(
        "cycle_id",
        "is_test",
        "actual",
        "round(least(greatest(prediction, 0), 100), 4) AS predicted",
    )
    rmse_exprs = [
        F.sqrt(F.avg((F.col("actual") - predicted) ** 2))
        for predicted in (F.col("predicted"), train_mean)
    ]
    return RecoveryForecast(
        predictions, *predictions.filter("is_test").agg(*rmse_exprs).first()
    )


def _build_examples(
    recoveries: DataFrame, sleeps: DataFrame, cycles: DataFrame, test_start: datetime
) -> DataFrame:
    nights = sleeps.dropna(
        subset=["start", "sleep_stage_total_in_bed_time_milli"]
    ).select(
        F.expr("id AS sleep_id"),
        "user_id",
        (F.col("start") >= F.lit(test_start)).alias("is_test"),
        shift_timestamp("start", -STRAIN_LAG).alias("known_until"),
        *[name for name in _FEATURE_LIMITS if name in sleeps.columns],
    )
    strains = cycles.filter("cycle_strain IS NOT NULL").select(
        "user_id", "start", "id", "cycle_strain"
    )
    nights = as_of_join(nights, strains, "user_id", "known_until", ["start", "id"])
    labels = recoveries.selectExpr(
        "cycle_id", "sleep_id", "recovery_score_value AS actual"
    ).dropna()
    feature_exprs = [
        expr
        for name, limit in _FEATURE_LIMITS.items()
        for expr in _impute_with_indicator(F.col(name), limit)
    ]
    return (
        lookup_join(labels, nights, ["sleep_id"], "inner")
        .withColumn("earlier_strain", F.col("match.cycle_strain"))
        .select(
            "cycle_id", "is_test", "actual", F.array(*feature_exprs).alias("inputs")
        )
    )


def _impute_with_indicator(value: Column, limit: float) -> tuple[Column, Column]:
    """Zero-fill, scale and clip a feature, adding a missing indicator so a linear model can learn a fill value."""
    return F.greatest(
        F.least(F.zeroifnull(value) / limit, F.lit(1.0)), F.lit(-1.0)
    ), F.isnull(value).cast("double")
