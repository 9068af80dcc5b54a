"""Ingestion audits for stale data, dangling references and overwritten records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.models import canonical, marts, staging
from pulselake.operators.frames import union_labelled
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import last_per_key
from pulselake.operators.ordered import Running, with_running_aggregates

# Delivery sequence numbers are unique, so each bucket holds at most 2**22 rows.
_SEQ_BUCKET_BITS = 22


def get_sync_status(pages: DataFrame) -> DataFrame:
    """Return the latest response per account and resource, flagging the latest overall with `is_newest`."""
    order_cols = ["fetched_at", "batch_no", "page_id"]
    latest_page = (
        pages.orderBy(*map(F.desc, order_cols))
        .limit(1)
        .selectExpr("page_id", "true AS is_newest")
    )
    return (
        last_per_key(pages, ["account_id", "resource"], order_cols)
        .join(F.broadcast(latest_page), "page_id", "left")
        .selectExpr(
            "account_id",
            "resource",
            "page_id",
            "fetched_at",
            "http_status",
            "is_newest IS TRUE AS is_newest",
        )
    )


def find_invalid_references(
    cycles: DataFrame, sleeps: DataFrame, recoveries: DataFrame
) -> DataFrame:
    """Return foreign key references whose target is 'missing' or belongs to an 'other_user'."""

    def check_foreign_key(
        records: DataFrame, primary_key: str, foreign_key: str, targets: DataFrame
    ) -> DataFrame:
        refs = records.filter(F.isnotnull(foreign_key)).selectExpr(
            f"{primary_key} AS record", f"{foreign_key} AS target", "user_id"
        )
        owners = targets.selectExpr("id AS target", "user_id AS owner", "true AS found")
        # A foreign key that is also the primary key cannot be skewed, and a plain join reuses the partitioning.
        joined = (
            refs.join(owners, "target", "left")
            if foreign_key == primary_key
            else lookup_join(refs, owners, ["target"])
        )
        return joined.selectExpr(
            "string(record) AS record_key",
            "string(target) AS target_key",
            "user_id",
            "CASE WHEN found IS NULL THEN 'missing' WHEN owner <> user_id THEN 'other_user' END AS problem",
        )

    checks = {
        "sleep_cycle": check_foreign_key(sleeps, "id", "cycle_id", cycles),
        "recovery_cycle": check_foreign_key(recoveries, "cycle_id", "cycle_id", cycles),
        "recovery_sleep": check_foreign_key(recoveries, "cycle_id", "sleep_id", sleeps),
    }
    return union_labelled(checks, "link").filter("problem IS NOT NULL")


def detect_mart_drift(stored: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """Return rebuilt rows that are absent from the stored mart ('missing') or differ from it ('stale').

    Compares all shared columns except the raw payload. Columns found only in the stored mart are
    appended to the result.
    """
    compare_cols = [
        name
        for name in rebuilt.columns
        if name in stored.columns and name not in (key, "raw")
    ]
    stored_only_cols = [name for name in stored.columns if name not in rebuilt.columns]
    drift = F.when(F.isnull("_stored"), "missing").when(
        F.col("_stored") != F.struct(*compare_cols), "stale"
    )
    return (
        rebuilt.join(
            stored.select(
                key, F.struct(*compare_cols).alias("_stored"), *stored_only_cols
            ),
            key,
            "left",
        )
        .withColumn("drift", drift)
        .filter("drift IS NOT NULL")
        .drop("_stored")
    )


def reconcile_sleep_layers(deliveries: DataFrame) -> DataFrame:
    """Given all sleep deliveries, return the sleeps that differ between the mart and the canonical table.

    The `cause` is 'mart_only', 'rounding' if the layers' rules alone explain the difference, or
    'revised' if a later delivery does. Both rules are applied to every delivery so that a single
    aggregation can select each layer's row.
    """
    passthrough_cols = ["arrival", *staging.STAGE_MILLIS.values()]
    canonical_minutes = canonical.sleep_minutes()
    values = F.struct(
        "user_id",
        "start_time",
        "end_time",
        "efficiency_pct",
        "respiratory_rate",
        *canonical_minutes,
    )
    has_required_fields = "user_id IS NOT NULL AND start_time IS NOT NULL"
    return (
        marts.sleep_sessions(
            staging.stage_sleeps(deliveries, passthrough_cols), passthrough_cols
        )
        .withColumn("by_mart", values)
        .withColumns(canonical_minutes)
        .withColumn("by_canon", values)
        .groupBy("sleep_id")
        .agg(
            F.expr("max_by(by_mart, arrival) AS mart"),
            F.expr(
                f"min_by(struct(by_mart, by_canon), arrival) FILTER (WHERE {has_required_fields}) AS first"
            ),
        )
        .filter("first IS NULL OR first.by_canon <> mart")
        .selectExpr(
            "sleep_id",
            """CASE WHEN first IS NULL THEN 'mart_only' WHEN first.by_mart = mart THEN 'rounding'
                ELSE 'revised' END AS cause""",
            "mart.duration_minutes AS mart_duration",
            "first.by_canon.duration_minutes AS canonical_duration",
            "mart.rem_minutes AS mart_rem",
            "first.by_canon.rem_minutes AS canonical_rem",
        )
    )


def build_recovery_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from all recovery deliveries, versioned on score state and main scores."""
    scores = F.expr(
        """struct(score_state, recovery_score_value AS recovery_score,
            recovery_resting_heart_rate AS resting_heart_rate, recovery_hrv_rmssd_milli AS hrv_rmssd_milli)"""
    )
    deduped = deliveries.select(
        "cycle_id", "arrival.batch_no", "arrival.seq", scores.alias("scores")
    ).distinct()
    keys = ["cycle_id"]
    order_cols = ["batch_no", "seq"]
    bucket = F.struct("batch_no", F.shiftright("seq", _SEQ_BUCKET_BITS))
    row_count = Running(F.sum, F.lit(1))

    previous_row = Running(F.max, F.struct(*order_cols, "scores"))
    with_previous = with_running_aggregates(
        deduped,
        keys,
        order_cols,
        bucket,
        before={"previous": previous_row},
        after={"later": row_count},
    )
    changes = with_previous.filter(
        "previous IS NULL OR previous.scores <> scores"
    ).selectExpr(*keys, *order_cols, "scores", "coalesce(later, 0) + 1 AS remaining")
    next_change = Running(F.min, F.struct(*order_cols, "remaining"))
    versions = with_running_aggregates(
        changes,
        keys,
        order_cols,
        bucket,
        before={"earlier": row_count},
        after={"next": next_change},
    )
    return versions.selectExpr(
        "cycle_id",
        "int(coalesce(earlier, 0) + 1) AS version_no",
        "scores.*",
        "seq AS from_seq",
        "next.seq AS to_seq",
        "remaining - coalesce(next.remaining, 0) AS deliveries",
    )
