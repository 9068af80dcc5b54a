"""Daily user metrics: activity summaries, cycle facts, wear streaks and active user counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import elapsed_micros, utc_day
from pulselake.models.staging import VITAL_UNITS
from pulselake.operators.frames import union_all

# 2**14 registers give a standard error of 0.8 percent in at most 16 kB per sketch.
_SKETCH_BITS = 14


def build_daily_summary(
    sleep_mart: DataFrame, workout_mart: DataFrame, vitals_mart: DataFrame
) -> DataFrame:
    """Summarize three marts per user and UTC day in one aggregation. Sleeps count toward the day they end."""
    events = union_all(
        [
            sleep_mart.select(
                "user_id",
                utc_day("end_time").alias("day"),
                F.expr("1 AS sleep"),
                "duration_minutes",
            ),
            workout_mart.select(
                "user_id",
                utc_day("start_time").alias("day"),
                F.expr("1 AS workout"),
                "calories",
            ),
            vitals_mart.select(
                "user_id", utc_day("measure_time").alias("day"), "metric", "value"
            ),
        ]
    )
    return (
        events.dropna(subset=["user_id", "day"])
        .groupBy("user_id", "day")
        .agg(
            F.count("sleep").alias("sleep_count"),
            F.sum("duration_minutes").alias("sleep_minutes"),
            F.count("workout").alias("workout_count"),
            F.sum("calories").alias("calories"),
            *[
                F.expr(f"avg(value) FILTER (WHERE metric = '{metric}') AS {metric}")
                for metric in VITAL_UNITS
            ],
        )
        .selectExpr("* EXCEPT (recovery_score)", "recovery_score")
    )


def build_cycle_facts(
    cycles: DataFrame, recoveries: DataFrame, sleeps: DataFrame
) -> DataFrame:
    """Return each cycle with its strain, recovery, longest non-nap sleep and nap count."""
    duration = elapsed_micros("start", "end")
    longest_first = F.struct(
        F.isnull(duration), -duration, "id", "sleep_efficiency_percentage"
    )
    sleep_stats = sleeps.groupBy("cycle_id").agg(
        F.min(F.when(F.expr("nap IS NOT TRUE"), longest_first)).alias("main"),
        F.count_if("nap").alias("naps"),
    )
    recovery_metrics = recoveries.selectExpr(
        "cycle_id",
        "recovery_score_value AS recovery_score",
        "recovery_hrv_rmssd_milli AS hrv_rmssd",
    )
    return (
        cycles.selectExpr(
            "id AS cycle_id", "user_id", "start AS start_time", "cycle_strain AS strain"
        )
        .join(recovery_metrics, "cycle_id", "left")
        .join(sleep_stats, "cycle_id", "left")
        .selectExpr(
            "* EXCEPT (main, naps)",
            "main.id AS main_sleep_id",
            "main.sleep_efficiency_percentage AS sleep_efficiency",
            "coalesce(naps, 0) AS nap_count",
        )
    )


def compute_wear_streaks(cycles: DataFrame) -> DataFrame:
    """Return each user's streaks of consecutive days with a cycle start, and the gap before each streak."""
    wear_days = (
        cycles.filter("start IS NOT NULL")
        .groupBy("user_id", utc_day("start").alias("day"))
        .count()
    )
    user_window = Window.partitionBy("user_id")
    # Gaps and islands: the day minus its row number is constant within a streak.
    streak_key = F.date_sub("day", F.row_number().over(user_window.orderBy("day")))
    return (
        wear_days.withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("count").alias("cycles"),
        )
        .withColumn(
            "gap_days",
            F.datediff(
                "first_day", F.lag("last_day").over(user_window.orderBy("first_day"))
            )
            - 1,
        )
        .drop("run")
    )


def estimate_active_users(deliveries: Sequence[DataFrame]) -> DataFrame:
    """Estimate distinct users per `received_at` day and over the 28-day window ending on that day.

    Only one HyperLogLog sketch per task and day is shuffled, never the user ids.
    """
    activity = union_all(
        df.select("user_id", "received_at") for df in deliveries
    ).filter("user_id IS NOT NULL")
    return (
        activity.groupBy(utc_day("received_at").alias("day"))
        .agg(F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
        .selectExpr("*", "explode(sequence(0, 27)) AS age")
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.expr(
                "max(hll_sketch_estimate(users)) FILTER (WHERE age = 0) AS daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_28d"),
        )
        .filter("daily_users IS NOT NULL")
    )
