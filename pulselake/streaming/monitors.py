"""Streaming jobs for near-real-time monitoring and alerting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulselake.analytics.labs import range_status
from pulselake.functions.times import DAY, to_micros, shift_timestamp, time_bucket
from pulselake.operators.merge import insert_if_absent
from pulselake.sources.fhir import OBSERVATIONS
from pulselake.sources.landing import decode_landed
from pulselake.sources.pages import page_error_reason
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Warehouse

LAB_ALERTS = TableSpec(
    "marts.lab_alerts",
    key=("id",),
    columns="""id STRING, patient_id STRING, code STRING, value_num DOUBLE, direction STRING, seq BIGINT,
        alerted_at TIMESTAMP, batch_no INT""",
    day_of="alerted_at",
    grain="month",
)
FETCH_HEALTH = TableSpec(
    "meta.fetch_health",
    key=("window_start", "resource"),
    columns="""window_start TIMESTAMP, resource STRING, responses BIGINT, rate_limited BIGINT, unauthorised BIGINT,
        server_errors BIGINT, broken_pages BIGINT""",
    day_of="window_start",
    key_fixes_day=True,
    grain="month",
)
PAIR_COLUMNS = """sleep_seq BIGINT, recovery_seq BIGINT, sleep_id STRING, user_id BIGINT, recovery_score DOUBLE,
    sleep_performance DOUBLE, paired_at TIMESTAMP"""


def abnormal_lab_alerts(
    warehouse: Warehouse, observation_feed: DataFrame
) -> DataStreamWriter:
    """Append one alert per observation, the first time it arrives with a value outside its reference range."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        abnormal_df = (
            OBSERVATIONS.accepted(decode_landed(batch_df, OBSERVATIONS))
            .withColumn("direction", range_status())
            .filter("patient_id IS NOT NULL AND direction IN ('low', 'high')")
            .selectExpr(
                "id",
                "patient_id",
                "code",
                "value_num",
                "direction",
                "received_at AS alerted_at",
                "arrival.*",
            )
        )
        insert_if_absent(
            warehouse.table(LAB_ALERTS),
            abnormal_df.drop("position"),
            order=["batch_no", "seq"],
        )

    return observation_feed.writeStream.foreachBatch(process_batch)


def fetch_health(warehouse: Warehouse, pages: DataFrame) -> DataStreamWriter:
    """Count responses and failures by type for each resource and 15-minute window.

    There is no watermark, so late pages are never dropped. The state grows by only 96 rows per
    resource per day.
    """
    status = F.col("http_status")
    counts_df = (
        pages.groupBy(F.window("fetched_at", "15 minutes"), "resource")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(status == 429).alias("rate_limited"),
            F.count_if(status == 401).alias("unauthorised"),
            F.count_if(status.between(500, 599)).alias("server_errors"),
            F.count(F.when(status == 200, page_error_reason())).alias("broken_pages"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Materialise the batch: a merge evaluates it more than once, and each evaluation would update the state store.
        with Scratch(warehouse.spark) as scratch:
            warehouse.table(FETCH_HEALTH).merge(scratch.keep(batch_df))

    return counts_df.writeStream.outputMode("update").foreachBatch(process_batch)


def sleep_recovery_pairs(
    folder: str,
    sleep_records: DataFrame,
    recovery_records: DataFrame,
    lateness: str = "1 hour",
) -> DataStreamWriter:
    """Join scored sleeps and recoveries received within 24 hours of each other on sleep ID, and append to `folder`.

    A delivery may lag the newest in its stream by up to `lateness`; `run_available_now` reports how many
    arrived later than that. The watermarks evict state for rows that can no longer be matched.
    """

    def deduplicate_scored(
        df: DataFrame, sleep_id_column: str, *columns: str
    ) -> DataFrame:
        scored_df = df.dropna(subset=[sleep_id_column, "score"]).selectExpr(
            "seq", "received_at", *columns
        )
        return scored_df.withWatermark("received_at", lateness).dropDuplicates(
            ["seq", "received_at"]
        )

    sleeps_df = deduplicate_scored(
        sleep_records, "id", "lower(id) AS id", "score.sleep_performance_percentage"
    )
    recoveries_df = deduplicate_scored(
        recovery_records,
        "sleep_id",
        "lower(sleep_id) AS id",
        "user_id",
        "score.recovery_score",
    )
    # Joining on a time bucket spreads a hot key across tasks. A recovery's matches lie in one of two adjacent buckets.
    candidate_buckets = [
        time_bucket(shift_timestamp("received_at", offset), 2 * DAY)
        for offset in (-DAY, DAY)
    ]
    sleeps_df = sleeps_df.withColumn(
        "period", time_bucket("received_at", 2 * DAY)
    ).alias("sleep")
    recoveries_df = recoveries_df.withColumn(
        "period", F.explode(F.array(*candidate_buckets))
    ).alias("recovery")
    # The intervals drive state eviction and allow for daylight saving. The last predicate enforces the exact limit.
    join_condition = F.expr(
        f"""sleep.id = recovery.id AND sleep.period = recovery.period
        AND recovery.received_at >= sleep.received_at - INTERVAL 26 HOURS
        AND recovery.received_at <= sleep.received_at + INTERVAL 26 HOURS
        AND abs(unix_micros(recovery.received_at) - unix_micros(sleep.received_at)) <= {to_micros(DAY)}"""
    )
    pairs_df = sleeps_df.join(recoveries_df, join_condition).selectExpr(
        "sleep.seq AS sleep_seq",
        "recovery.seq AS recovery_seq",
        "sleep.id AS sleep_id",
        "user_id",
        "recovery_score",
        "sleep_performance_percentage AS sleep_performance",
        "greatest(sleep.received_at, recovery.received_at) AS paired_at",
    )
    return pairs_df.writeStream.format("parquet").option("path", folder)
