"""Sleep duration and continuity metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import elapsed_micros, to_micros, time_bucket, utc_week
from pulselake.models.staging import STAGE_MILLIS
from pulselake.operators.ordered import Running, with_running_aggregates

SLEEP_NEED_COLUMNS = (
    "sleep_needed_baseline_milli",
    "sleep_needed_need_from_sleep_debt_milli",
    "sleep_needed_need_from_recent_strain_milli",
    "sleep_needed_need_from_recent_nap_milli",
)


def compute_weekly_sleep_debt(sleeps: DataFrame) -> DataFrame:
    """Compare actual and needed sleep per user and week, excluding naps. Surplus sleep does not offset debt."""
    nights = (
        sleeps.filter("nap IS NOT TRUE AND sleep_needed_baseline_milli IS NOT NULL")
        .select(
            "user_id",
            utc_week("end").alias("week_start"),
            sum(F.col(STAGE_MILLIS[stage]) for stage in ("rem", "light", "deep")).alias(
                "asleep"
            ),
            sum(F.zeroifnull(name) for name in SLEEP_NEED_COLUMNS).alias("needed"),
        )
        .dropna()
    )
    return nights.groupBy("user_id", "week_start").agg(
        F.expr("count(*) AS sleeps"),
        F.expr("count_if(asleep < needed) AS short_sleeps"),
        F.expr("sum(asleep) AS asleep_milli"),
        F.expr("sum(needed) AS needed_milli"),
        F.expr("sum(greatest(needed - asleep, 0)) AS debt_milli"),
    )


def merge_sleep_episodes(
    sleeps: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Merge each user's sleeps that overlap or are at most `max_gap` apart, without double-counting time.

    Sleeps starting in the same time bucket of width `max_gap` always share an episode. They are
    pre-aggregated, so the per-user window sees at most one row per bucket regardless of sleep count.
    """
    intervals = sleeps.filter("user_id IS NOT NULL AND end > start").select(
        "user_id", "start", "end"
    )
    bucket = time_bucket("start", max_gap)
    with_max_end = with_running_aggregates(
        intervals,
        ["user_id"],
        ["start", "end"],
        bucket,
        before={"reach": Running(F.max, F.col("end"))},
    )
    added_micros = F.greatest(
        elapsed_micros(F.greatest("start", "reach"), "end"), F.lit(0)
    )
    buckets = with_max_end.groupBy("user_id", bucket.alias("slot")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.count("*").alias("sleeps"),
        F.sum(added_micros).alias("covered_micros"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_micros = elapsed_micros(
        F.max("end").over(user_window.rowsBetween(Window.unboundedPreceding, -1)),
        "start",
    )
    return (
        buckets.withColumn("pause", gap_micros)
        .withColumn(
            "episode", F.count_if(F.col("pause") > to_micros(max_gap)).over(user_window)
        )
        .groupBy("user_id", "episode")
        .agg(
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.sum("sleeps").alias("sleeps"),
            F.sum("covered_micros").alias("covered_micros"),
        )
        .drop("episode")
    )
