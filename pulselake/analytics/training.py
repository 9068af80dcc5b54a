"""Workout analytics: rollups, personal bests, enrichment and training load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.numbers import ratio
from pulselake.functions.text import normalize_text
from pulselake.functions.times import utc_day, utc_week
from pulselake.functions.units import MILLIS_PER_MINUTE, to_kilocalories
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import top_n_per_key
from pulselake.operators.temporal import as_of_join, covering_interval_join

FITNESS_DAYS = 42
FATIGUE_DAYS = 7
# Short enough that inverting the fastest decay over a full period cannot overflow a double.
_PERIOD_DAYS = 1024


def _normalized_sport() -> Column:
    return F.coalesce(normalize_text("sport_name"), F.lit("unknown")).alias("sport")


def build_weekly_rollup(workouts: DataFrame) -> DataFrame:
    """Aggregate workouts, users, calories, distance and time in zones 4-5 by week and sport, with subtotals."""
    # Pre-aggregate per user so that the cube expands far fewer rows.
    per_user = (
        workouts.filter("start IS NOT NULL")
        .groupBy(utc_week("start").alias("week_start"), _normalized_sport(), "user_id")
        .agg(
            F.count("*").alias("workouts"),
            F.sum(F.zeroifnull("workout_kilojoule")).alias("kilojoules"),
            F.sum(F.zeroifnull("workout_distance_meter")).alias("meters"),
            F.sum(
                F.zeroifnull("zone_four_milli") + F.zeroifnull("zone_five_milli")
            ).alias("hard_millis"),
        )
    )
    totals = per_user.cube("week_start", "sport").agg(
        F.expr(
            "array('week_sport', 'week', 'sport', 'total')[int(grouping_id())] AS level"
        ),
        F.sum("workouts").alias("workouts"),
        F.count_distinct("user_id").alias("users"),
        to_kilocalories(F.sum("kilojoules")).alias("calories"),
        (F.sum("meters") / 1000).alias("distance_km"),
        (F.sum("hard_millis") / MILLIS_PER_MINUTE).alias("hard_minutes"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def get_personal_bests(workouts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` workouts by strain for each user and sport. Ties go to the earlier workout."""
    scored = workouts.dropna(subset=["user_id", "workout_strain"]).withColumn(
        "sport", _normalized_sport()
    )
    order_by = [F.desc("workout_strain"), F.asc_nulls_last("start"), F.asc("id")]
    return top_n_per_key(scored, ["user_id", "sport"], order_by, top_n).selectExpr(
        "user_id",
        "sport",
        "place",
        "id AS workout_id",
        "start AS start_time",
        "workout_strain AS strain",
    )


def assign_cycles(
    workouts: DataFrame, cycles: DataFrame, recoveries: DataFrame
) -> DataFrame:
    """Join each workout to the user's cycle that contains its start time, and add that cycle's recovery score.

    Overlapping cycles are resolved by latest start, then by highest id.
    """
    workout_starts = workouts.selectExpr(
        "id AS workout_id", "user_id", "start AS start_time"
    )
    cycle_intervals = cycles.select("user_id", "start", "end", "id")
    joined = covering_interval_join(
        workout_starts, cycle_intervals, "user_id", "start_time", "start", "end"
    )
    scores = recoveries.selectExpr("cycle_id", "recovery_score_value AS recovery_score")
    return lookup_join(
        joined.selectExpr(*workout_starts.columns, "match.id AS cycle_id"),
        scores,
        ["cycle_id"],
    )


def compute_relative_intensity(
    workouts: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compute each workout's heart rate and energy relative to the body measurement as of its start time.

    `measurements` must hold the full body measurement history, not just the latest record. Both DataFrames
    need an unrounded `exact_heart_rate`: the average for workouts and the maximum for measurements.
    """
    workout_metrics = workouts.select(
        "id", "user_id", "start", "exact_heart_rate", "workout_kilojoule"
    )
    measurement_history = measurements.selectExpr(
        "account_id AS user_id",
        "received_at",
        "arrival",
        "exact_heart_rate",
        "weight_kilogram",
    )
    return as_of_join(
        workout_metrics,
        measurement_history,
        "user_id",
        "start",
        ["received_at", "arrival"],
    ).select(
        F.expr("id AS workout_id"),
        "user_id",
        F.expr("match.received_at AS measured_at"),
        ratio(F.col("exact_heart_rate"), F.col("match.exact_heart_rate")).alias(
            "heart_rate_share"
        ),
        ratio(
            to_kilocalories(F.col("workout_kilojoule")), F.col("match.weight_kilogram")
        ).alias("kcal_per_kg"),
    )


def compute_daily_totals(workouts: DataFrame) -> DataFrame:
    """Compute the workout count, total calories and maximum strain per user and UTC day."""
    return (
        workouts.dropna(subset=["user_id", "start"])
        .groupBy("user_id", utc_day("start").alias("day"))
        .agg(
            F.count("*").alias("workouts"),
            to_kilocalories(F.sum("workout_kilojoule")).alias("calories"),
            F.max("workout_strain").alias("max_strain"),
        )
    )


def compute_fitness_fatigue(workouts: DataFrame) -> DataFrame:
    """Compute exponentially weighted moving averages of daily strain over 42 days (fitness) and 7 days (fatigue).

    Returns one row per day from a user's first workout to the last. Strain is summed per day first,
    so each window partition holds at most one row per calendar day. The averages are computed for
    training days only; rest days are gap-filled afterwards by applying the decay.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    training_days = (
        workouts.dropna(subset=["user_id", "start"])
        .groupBy("user_id", utc_day("start").alias("day"))
        .agg(F.sum(F.zeroifnull("workout_strain")).alias("load"))
        .withColumn("next_day", F.lead("day").over(user_window))
    )
    averages = _with_ewma(
        _with_ewma(training_days, "fitness", FITNESS_DAYS), "fatigue", FATIGUE_DAYS
    )
    rest_days = F.col("rest")
    return (
        averages.selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(next_day, day) - 1, 0))) AS rest",
        )
        .select(
            "user_id",
            F.date_add("day", rest_days).alias("day"),
            F.when(rest_days == 0, F.col("load")).otherwise(0.0).alias("daily_load"),
            _apply_decay(F.col("fitness"), FITNESS_DAYS, rest_days).alias("fitness"),
            _apply_decay(F.col("fatigue"), FATIGUE_DAYS, rest_days).alias("fatigue"),
        )
        .withColumn("load_ratio", F.try_divide("fatigue", "fitness"))
    )


def _apply_decay(value: Column, horizon: int, days: Column) -> Column:
    return value * F.pow(F.lit((horizon - 1) / horizon), days)


def _with_ewma(training_days: DataFrame, output_col: str, horizon: int) -> DataFrame:
    """Add `output_col`, the exponentially weighted moving average of each user's `load` up to each `day`.

    Rescaling loads to a common reference day turns the average into a running sum. To avoid overflow,
    the sum and its reference day reset each period, and the decayed totals of earlier periods are added.
    """

    def get_period_start(date_col: str) -> Column:
        return F.unix_date(date_col) - F.pmod(
            F.unix_date(date_col), F.lit(_PERIOD_DAYS)
        )

    def add_decayed_total(acc: Column, prior: Column) -> Column:
        return acc + _apply_decay(
            prior["total"], horizon, F.col("period") - prior["period"]
        )

    offset = F.unix_date("day") - F.col("period")
    period_window = Window.partitionBy("user_id", "period").orderBy("day")
    prior_window = (
        Window.partitionBy("user_id")
        .orderBy("period", "day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    period_total = F.when(
        get_period_start("next_day") > F.col("period"), F.struct("period", "total")
    )
    return (
        training_days.withColumn("period", get_period_start("day"))
        .withColumn(
            "total",
            F.sum(_apply_decay(F.col("load") / horizon, horizon, -offset)).over(
                period_window
            ),
        )
        .withColumn("earlier", F.collect_list(period_total).over(prior_window))
        .withColumn(
            output_col,
            _apply_decay(
                F.aggregate("earlier", F.col("total"), add_decayed_total),
                horizon,
                offset,
            ),
        )
        .drop("period", "total", "earlier")
    )
