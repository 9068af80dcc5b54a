"""Parse landed wearable API responses into a feed of records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.payloads import (
    with_pushdown_barrier,
    is_json_object,
    parse_payload,
    parse_strict_json_object,
)
from pulselake.functions.times import utc_day
from pulselake.sources.resource import Resource, arrival
from pulselake.sources.wearable import COLLECTION_NAMES, RESOURCES

# Read records as strings to preserve their full JSON, including unknown fields.
ENVELOPE_SCHEMA = "records ARRAY<STRING>, next_token STRING, nextToken STRING"
# Sentinel status for a request that raised an exception and got no response. The body holds the error.
NO_RESPONSE_STATUS = 0


def page_body() -> Column:
    """Return a page's JSON body, substituting '{}' for the empty body the API sends when it has no data."""
    return F.expr("if(body = '', '{}', body)")


def page_error_reason() -> Column:
    """Return the reason a page is invalid, or null if it is valid."""
    return (
        F.when(
            F.col("http_status") == NO_RESPONSE_STATUS,
            F.expr("concat_ws(': ', 'request failed', body)"),
        )
        .when(
            F.col("http_status") != 200, F.expr("concat('http status ', http_status)")
        )
        .when(F.isnull("body"), "missing body")
        .when(~is_json_object(page_body()), "body is not a JSON object")
    )


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Add each page's parsed `envelope`, and an error `reason` for invalid pages.

    A single strict parse validates a page and splits out its records. Only pages that fail it are parsed again.
    """
    strict_envelope = F.when(
        F.col("http_status") == 200,
        parse_strict_json_object(page_body(), ENVELOPE_SCHEMA),
    )
    parsed_df = pages.withColumn("envelope", with_pushdown_barrier(strict_envelope))
    parsed_df = parsed_df.withColumn(
        "reason",
        with_pushdown_barrier(F.when(F.isnull("envelope"), page_error_reason())),
    )
    return parsed_df.withColumn(
        "envelope", F.coalesce("envelope", parse_payload(page_body(), ENVELOPE_SCHEMA))
    )


def page_records() -> Column:
    """Return the records of a valid page from `parse_envelopes`. A profile or body measurement page is one record."""
    return F.when(
        F.col("resource").isin(COLLECTION_NAMES), F.col("envelope.records")
    ).otherwise(F.array(page_body()))


def scan_pages(
    pages: DataFrame, resources: Sequence[Resource] = RESOURCES
) -> DataFrame:
    """Explode pages into a feed with one row per record of a valid page and one row with a `reason` per invalid page.

    The feed preserves `account_id`; `arrival.seq` is the page ID.
    """
    raw_records = F.when(F.isnull("reason"), page_records()).otherwise(F.array("body"))
    return (
        parse_envelopes(
            pages.filter(
                F.col("resource").isin([resource.name for resource in resources])
            )
        )
        .select("*", F.posexplode(raw_records).alias("position", "raw"))
        .select(
            "resource",
            arrival("page_id", "position"),
            F.expr("fetched_at AS received_at"),
            "raw",
            "reason",
            F.expr("reason IS NULL AS is_record"),
            "account_id",
        )
    )


def refreshed_days(pages: DataFrame) -> DataFrame:
    """Return each (resource, account_id, day) covered by a daily refresh, with its latest `batch_no`.

    A page covers the day before its `asked_at`, which is null for non-refresh pages. Only valid
    pages count, so a fetch that failed entirely cannot trigger deletes.
    """
    return (
        pages.filter(
            F.isnotnull("asked_at")
            & F.col("resource").isin(COLLECTION_NAMES)
            & F.isnull(page_error_reason())
        )
        .groupBy(
            "resource", "account_id", F.date_sub(utc_day("asked_at"), 1).alias("day")
        )
        .agg(F.max("batch_no").alias("batch_no"))
    )
