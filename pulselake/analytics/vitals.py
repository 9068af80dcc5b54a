"""Morning vitals analytics: rolling baselines, population percentiles and correlation with prior-day strain."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.numbers import denoised
from pulselake.functions.times import (
    HOUR,
    elapsed_micros,
    to_micros,
    time_bucket,
    utc_day,
    utc_week,
)
from pulselake.models.staging import VITAL_UNITS, stage_recoveries, unpivot_vitals
from pulselake.operators.ordered import Running, with_running_aggregates

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
MAX_NEXT_CYCLE_GAP = timedelta(hours=36)
MIN_PAIRS = 3
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def compute_baselines(recoveries: DataFrame) -> DataFrame:
    """Compute each user's daily mean of each vital and its z-score against the preceding 28 calendar days."""
    daily_means = (
        stage_recoveries(recoveries)
        .dropna(subset=["user_id", "measure_time"])
        .groupBy("user_id", utc_day("measure_time").alias("day"))
        .agg(*[F.avg(metric).alias(metric) for metric in VITAL_UNITS])
    )
    window = (
        Window.partitionBy("user_id", "metric")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    day_count = F.count("value").over(window)
    has_baseline = day_count >= MIN_BASELINE_DAYS
    return (
        unpivot_vitals(daily_means)
        .select("user_id", "metric", "day", denoised(F.col("value")).alias("value"))
        .withColumns(
            {
                "baseline_days": day_count.cast("int"),
                "baseline_mean": F.when(has_baseline, F.avg("value").over(window)),
                "baseline_sd": F.when(
                    has_baseline, F.stddev_samp("value").over(window)
                ),
            }
        )
        .withColumns(
            {name: denoised(F.col(name)) for name in ("baseline_mean", "baseline_sd")}
        )
        .withColumn(
            "z_score",
            denoised(F.expr("try_divide(value - baseline_mean, baseline_sd)")),
        )
    )


def compute_weekly_percentiles(recoveries: DataFrame) -> DataFrame:
    """Compute population statistics per vital and week: exact count, min and max, and approximate p10, p50 and p90."""
    return (
        unpivot_vitals(stage_recoveries(recoveries).filter("measure_time IS NOT NULL"))
        .groupBy("metric", utc_week("measure_time").alias("week_start"))
        .agg(
            F.count("*").alias("measurements"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.percentile_approx("value", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p10", "cuts[1] AS p50", "cuts[2] AS p90"
        )
    )


def compute_strain_recovery_correlation(
    cycles: DataFrame, recoveries: DataFrame
) -> DataFrame:
    """Compute the per-user correlation and regression slope of next-cycle recovery score against cycle strain."""
    joined = (
        cycles.filter("start IS NOT NULL")
        .selectExpr("id AS cycle_id", "user_id", "start", "cycle_strain")
        .join(
            recoveries.selectExpr("cycle_id", "recovery_score_value AS recovery"),
            "cycle_id",
            "left",
        )
    )
    order_by = ["start", "cycle_id"]
    previous = Running(F.max, F.struct(*order_by, "cycle_strain"))
    pairs = (
        with_running_aggregates(
            joined,
            ["user_id"],
            order_by,
            time_bucket("start", HOUR),
            before={"previous": previous},
        )
        .filter(
            elapsed_micros("previous.start", "start") <= to_micros(MAX_NEXT_CYCLE_GAP)
        )
        .selectExpr("user_id", "previous.cycle_strain AS strain", "recovery")
        .dropna()
    )
    is_defined = F.expr(
        f"count(*) >= {MIN_PAIRS} AND min(strain) < max(strain) AND min(recovery) < max(recovery)"
    )
    covariance = F.covar_pop("strain", "recovery")
    correlation = F.try_divide(
        covariance, F.stddev_pop("strain") * F.stddev_pop("recovery")
    )
    return pairs.groupBy("user_id").agg(
        F.count("*").alias("pairs"),
        denoised(F.avg("strain")).alias("mean_strain"),
        denoised(F.avg("recovery")).alias("mean_recovery"),
        F.when(is_defined, denoised(correlation)).alias("correlation"),
        F.when(
            is_defined, denoised(F.try_divide(covariance, F.var_pop("strain")))
        ).alias("slope"),
    )
