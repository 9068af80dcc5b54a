"""Lab result analytics: reference ranges, trends, population percentiles and enrichment with wearable vitals."""

from datetime import timedelta
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.analytics.vitals import PERCENTILE_ACCURACY
from pulselake.functions.times import HOUR, to_micros, time_bucket, utc_day
from pulselake.models.staging import stage_recoveries
from pulselake.operators.lookup import lookup_join
from pulselake.operators.ordered import Running, with_running_aggregates
from pulselake.operators.temporal import with_trailing_sums
from pulselake.storage.scratch import Scratch

VITALS_LOOKBACK = timedelta(days=7)
_VITALS_MEAN_COLUMNS = {
    "mean_resting_hr": "resting_hr",
    "mean_hrv": "hrv_rmssd",
    "mean_recovery": "recovery_score",
}


def range_status() -> Column:
    """Classify an observation as 'low', 'high' or 'normal', or 'unknown' if its value or both bounds are null."""
    return F.expr("""CASE
            WHEN value_num IS NULL OR coalesce(reference_low, reference_high) IS NULL THEN 'unknown'
            WHEN value_num < reference_low THEN 'low'
            WHEN value_num > reference_high THEN 'high'
            ELSE 'normal'
        END""")


def summarize_reference_ranges(observations: DataFrame) -> DataFrame:
    """Count results, patients and conflicting abnormal flags per test, unit and range status."""
    conflict_sql = """CASE range_status
        WHEN 'low' THEN abnormal_flag IS DISTINCT FROM 'L'
        WHEN 'high' THEN abnormal_flag IS DISTINCT FROM 'H'
        WHEN 'normal' THEN abnormal_flag IN ('H', 'L')
    END"""
    return (
        observations.withColumn("range_status", range_status())
        .withColumn("conflict", F.expr(conflict_sql))
        .groupBy("code", "unit", "range_status")
        .agg(
            F.count("*").alias("results"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_if("conflict").alias("flag_conflicts"),
        )
    )


def compute_trends(observations: DataFrame) -> DataFrame:
    """Number each patient's results per test and unit, and compute the change from the previous result."""
    results = observations.selectExpr(
        "id",
        "patient_id",
        "code",
        "unit",
        "effective_datetime AS collected_at",
        "value_num",
    ).dropna(subset=["patient_id", "code", "collected_at", "value_num"])
    order_cols = ["collected_at", "id"]
    sequenced = with_running_aggregates(
        results,
        ["patient_id", "code", "unit"],
        order_cols,
        _trend_bucket(results),
        before={
            "earlier": Running(F.sum, F.lit(1)),
            "previous": Running(F.max, F.struct(*order_cols, "value_num")),
        },
        after={"followed": Running(F.max, F.lit(True))},
    )
    return sequenced.select(
        *results.columns,
        F.expr("int(coalesce(earlier, 0) + 1) AS result_no"),
        F.expr("value_num - previous.value_num AS value_change"),
        F.datediff(utc_day("collected_at"), utc_day("previous.collected_at")).alias(
            "days_since"
        ),
        F.expr("followed IS NULL AS is_latest"),
    )


def _trend_bucket(results: DataFrame) -> Column:
    """Bucket results by hour, and also by id prefix when the timestamp is exactly on the hour.

    This splits up date-only results, which all tie at midnight. The prefix is the ids' common prefix plus two characters.
    """
    common_prefix = commonprefix(
        [bound or "" for bound in results.agg(F.min("id"), F.max("id")).first()]
    )
    is_on_the_hour = F.unix_micros("collected_at") % to_micros(HOUR) == 0
    id_prefix = F.when(is_on_the_hour, F.substring("id", 1, len(common_prefix) + 2))
    return F.struct(time_bucket("collected_at", HOUR), ~is_on_the_hour, id_prefix)


def compute_value_percentiles(observations: DataFrame) -> DataFrame:
    """Compute the approximate median and central 95 percent interval per test and unit."""
    return (
        observations.dropna(subset=["code", "value_num"])
        .groupBy("code", "unit")
        .agg(
            F.count("*").alias("results"),
            F.percentile_approx(
                "value_num", [0.025, 0.5, 0.975], PERCENTILE_ACCURACY
            ).alias("cuts"),
        )
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p025", "cuts[1] AS p500", "cuts[2] AS p975"
        )
    )


def enrich_with_vitals(
    observations: DataFrame, patient_users: DataFrame, recoveries: DataFrame
) -> DataFrame:
    """Return each dated result of a linked patient with their mean vitals for the week before collection.

    `patient_users` maps each `patient_id` to one `user_id`.
    """
    dated_results = observations.filter("effective_datetime IS NOT NULL")
    linked_results = lookup_join(
        dated_results, patient_users, ["patient_id"], "inner"
    ).selectExpr(
        "id",
        "patient_id",
        "user_id",
        "code",
        "effective_datetime AS collected_at",
        "value_num",
    )
    # Materialize the samples: the trailing sums read them twice, and the source may still be unparsed JSON.
    samples = Scratch(observations.sparkSession).keep(linked_results)
    vitals = stage_recoveries(recoveries).withColumnRenamed(
        "measure_time", "collected_at"
    )
    sum_exprs = {"recoveries": F.lit(1)}
    for vital in _VITALS_MEAN_COLUMNS.values():
        sum_exprs |= {
            f"{vital}_total": F.col(vital),
            f"{vital}_count": F.isnotnull(vital).cast("int"),
        }
    return with_trailing_sums(
        samples, vitals, "user_id", "collected_at", VITALS_LOOKBACK, sum_exprs
    ).selectExpr(
        *samples.columns,
        "coalesce(recoveries, 0) AS recoveries",
        *[
            f"try_divide({vital}_total, {vital}_count) AS {mean_col}"
            for mean_col, vital in _VITALS_MEAN_COLUMNS.items()
        ],
    )


def build_code_mapping(
    report_results: DataFrame, coded_observations: DataFrame
) -> DataFrame:
    """Map each test name in the reports to the most frequent code among observations with that display name."""
    test_names = report_results.groupBy(
        F.expr("lower(trim(code_text)) AS test_name")
    ).agg(F.count("*").alias("report_rows"))
    top_codes = (
        coded_observations.filter("code IS NOT NULL")
        .groupBy(F.expr("lower(trim(code_display)) AS test_name"), "code")
        .count()
        .groupBy("test_name")
        .agg(
            F.expr("min(struct(-count, code, count)) AS best"),
            F.count("*").alias("codes"),
        )
    )
    return test_names.join(top_codes, "test_name", "left").selectExpr(
        "test_name",
        "report_rows",
        "best.code",
        "coalesce(best.count, 0) AS supporting_rows",
        "coalesce(codes, 0) AS candidate_codes",
    )
