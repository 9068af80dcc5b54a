"""Read collections from a paginated API using cursor-based pagination."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.functions.text import null_if_empty
from pulselake.functions.times import previous_utc_day, utc_now
from pulselake.operators.chains import traverse_chains
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import first_per_key
from pulselake.sources.pages import NO_RESPONSE_STATUS, parse_envelopes, page_records
from pulselake.sources.wearable import COLLECTION_NAMES
from pulselake.storage.scratch import Scratch

MAX_PAGE_SIZE = 25
_PAGES_PER_ARROW_BATCH = 200
_RESPONSE_SCHEMA = """fetched_at TIMESTAMP, fetch_id BIGINT, account_id BIGINT, resource STRING,
    page_token STRING, http_status INT, body STRING"""


@dataclass(frozen=True)
class PageQuery:
    """API query parameters: a time window with optional bounds, and a page size.

    Attributes:
        daily_refresh: Whether the window is a single day that the results should overwrite.
            The flag is also recorded on the responses.
    """

    since: datetime | None = None
    until: datetime | None = None
    page_size: int = MAX_PAGE_SIZE
    daily_refresh: bool = False

    @classmethod
    def previous_day(cls, run_time: datetime) -> "PageQuery":
        """Build the daily refresh query for the UTC day before `run_time`."""
        return cls(*previous_utc_day(run_time), daily_refresh=True)


# Returns the API responses for a query, with the same columns as the landed `api_pages`.
PageSource = Callable[[PageQuery], DataFrame]
# Makes one request: (account_id, resource, query, cursor) -> (HTTP status, body).
GetPage = Callable[[int, str, PageQuery, str | None], tuple[int, str | None]]


@dataclass(frozen=True)
class FetchResult:
    """The result of following pagination cursors.

    Attributes:
        walks: One row per `fetch_id`, with the counts of reachable `pages` and `records`, the `last_page_id`,
            and the `outcome`: 'complete', 'broken' if a cursor has no valid response, or 'loop' if one repeats.
        pages: The `page_no` and the number of `records` of each reachable page.
        records: The records on reachable pages. Sort by `fetch_id`, `page_no`, `position` for cursor order.
        responses: All responses without their bodies, with a rejection `reason` for invalid pages.
    """

    walks: DataFrame
    pages: DataFrame
    records: DataFrame
    responses: DataFrame


def fetch_collections(
    source: PageSource,
    since: datetime | None = None,
    until: datetime | None = None,
    page_size: int = MAX_PAGE_SIZE,
) -> FetchResult:
    """Query `source` for a time window and traverse each collection fetch from its first page to its last."""
    pages_df = source(PageQuery(since, until, min(page_size, MAX_PAGE_SIZE)))
    return follow_cursors(pages_df.where(F.col("resource").isin(COLLECTION_NAMES)))


def follow_cursors(pages_df: DataFrame) -> FetchResult:
    """Traverse the cursor chain of each fetch. Profile and body fetches end at their first valid page.

    Each cursor resolves to the first valid page requested with it, so retries and duplicate
    responses do not affect the result. The traversal uses only ids and cursors, never the bodies.
    `pages_df` is scanned once for the traversal, and again only to produce `records`.
    """
    is_paginated = F.col("resource").isin(COLLECTION_NAMES)
    cursor = F.coalesce(
        null_if_empty("envelope.next_token"), null_if_empty("envelope.nextToken")
    )
    cursor_cols = {
        "page_token": F.when(is_paginated, F.col("page_token")),
        "cursor": F.when(is_paginated, cursor),
    }
    pages_df, scratch = parse_envelopes(pages_df), Scratch(pages_df.sparkSession)
    enriched_df = pages_df.withColumns(
        {**cursor_cols, "records": F.zeroifnull(F.array_size(page_records()))}
    )
    responses_df = scratch.keep(enriched_df.drop("body", "envelope"))
    linked_df = scratch.keep(_link_next_pages(responses_df.where("reason IS NULL")))
    edges_df = linked_df.selectExpr(
        "fetch_id AS chain", "page_id AS node", "successor", "is_start"
    )
    visited_df = scratch.keep(
        traverse_chains(edges_df, scratch).selectExpr(
            "node AS page_id", "step + 1 AS page_no"
        )
    )

    fetch_stats_df = (
        linked_df.join(visited_df, "page_id")
        .groupBy("fetch_id")
        .agg(
            F.sum("records").alias("records"),
            F.max(F.struct("page_no", "page_id", "outcome")).alias("last"),
        )
    )
    fetch_ids_df = responses_df.select("fetch_id").distinct()
    summary_df = fetch_ids_df.join(fetch_stats_df, "fetch_id", "left").selectExpr(
        "fetch_id",
        "coalesce(last.page_no, 0) AS pages",
        "coalesce(records, 0) AS records",
        "last.page_id AS last_page_id",
        "coalesce(last.outcome, 'broken') AS outcome",
    )
    exploded_records = F.posexplode(page_records()).alias("position", "raw")
    metadata_cols = ("fetch_id", "account_id", "resource", "fetched_at", "page_no")
    page_sizes_df = linked_df.join(visited_df, "page_id").select(
        "fetch_id", "page_no", "records"
    )
    records_df = (
        pages_df.where("reason IS NULL")
        .join(visited_df, "page_id")
        .select(*metadata_cols, exploded_records)
    )
    return FetchResult(summary_df, page_sizes_df, records_df, responses_df)


def _link_next_pages(valid_df: DataFrame) -> DataFrame:
    """Deduplicate pages and link each to its successor. `outcome` applies if the traversal ends on that page."""
    metadata_df = valid_df.select(
        "fetch_id", "page_token", "batch_no", "page_id", "cursor", "records"
    )
    deduped_df = first_per_key(
        metadata_df, ["fetch_id", "page_token"], ["batch_no", "page_id"]
    )
    successors_df = deduped_df.where("page_token IS NOT NULL").selectExpr(
        "fetch_id", "page_token AS cursor", "page_id AS successor"
    )
    return lookup_join(deduped_df, successors_df, ["fetch_id", "cursor"]).selectExpr(
        "fetch_id",
        "page_id",
        "successor",
        "records",
        "page_token IS NULL AS is_start",
        "CASE WHEN cursor IS NULL THEN 'complete' WHEN successor IS NULL THEN 'broken' ELSE 'loop' END AS outcome",
    )


def live_source(
    requests_df: DataFrame,
    get_page: GetPage,
    batch_no: int,
    slice_length: timedelta | None = None,
) -> PageSource:
    """Create a page source that calls `get_page` on the executors for each (account_id, resource) row.

    `get_page` handles authentication, retries and backoff. If it raises, only that fetch ends, with a failed
    page that records the error. Cursor pagination is sequential, so `slice_length` splits a bounded window
    into parallel fetches. A daily refresh is never split, since only a full day may overwrite a stored day.
    Responses are materialized before they are returned, so downstream actions do not call the API again.
    """
    spark = requests_df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_SCHEMA))

    def fetch_pages(query: PageQuery) -> DataFrame:
        queries = _split_query_window(query, slice_length)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fetch_rows = (row for batch in batches for row in batch.to_pylist())
            responses = (
                page
                for row in fetch_rows
                for page in _paginate(get_page, row, queries[row["slice"]])
            )
            while chunk := list(islice(responses, _PAGES_PER_ARROW_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        last_slice = F.when(
            F.col("resource").isin(COLLECTION_NAMES), len(queries) - 1
        ).otherwise(0)
        pages_df = (
            requests_df.select(
                "account_id",
                "resource",
                F.explode(F.sequence(F.lit(0), last_slice)).alias("slice"),
            )
            .repartition(
                spark.sparkContext.defaultParallelism, "account_id", "resource", "slice"
            )
            .withColumn("fetch_id", F.monotonically_increasing_id())
            .mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
            .withColumn("page_id", F.monotonically_increasing_id())
            .withColumns(
                {
                    "batch_no": F.lit(batch_no),
                    "daily_refresh": F.lit(query.daily_refresh),
                }
            )
        )
        return Scratch(spark).keep(pages_df)

    return fetch_pages


def _split_query_window(
    query: PageQuery, interval: timedelta | None
) -> list[PageQuery]:
    if (
        query.daily_refresh
        or None in (interval, query.since, query.until)
        or query.until <= query.since
    ):
        return [query]
    starts = [
        query.since + i * interval
        for i in range(-((query.since - query.until) // interval))
    ]
    return [
        PageQuery(start, min(start + interval, query.until), query.page_size)
        for start in starts
    ]


def _paginate(get_page: GetPage, fetch_row: dict, query: PageQuery) -> Iterator[dict]:
    """Yield the responses for one fetch until the next cursor is missing or repeats."""
    token, seen_tokens = None, set()
    while token not in seen_tokens:
        seen_tokens.add(token)
        status, body = _try_get_page(
            get_page, fetch_row["account_id"], fetch_row["resource"], query, token
        )
        yield {
            **fetch_row,
            "fetched_at": utc_now(),
            "page_token": token,
            "http_status": status,
            "body": body,
        }
        token = _parse_next_cursor(body) if status == 200 else None


def _try_get_page(get_page: GetPage, *request_args) -> tuple[int, str | None]:
    """Request one page. On an exception or invalid result, return an error response instead of failing the task."""
    try:
        status, body = get_page(*request_args)
        if not 100 <= status <= 999:
            raise ValueError(f"{status} is no HTTP status")
        return (
            int(status),
            pa.scalar(body, pa.string()).cast(pa.binary()).cast(pa.string()).as_py(),
        )
    except Exception as exc:
        return (
            NO_RESPONSE_STATUS,
            f"{type(exc).__name__}: {exc}".encode(errors="replace").decode(),
        )


def _parse_next_cursor(body: str | None) -> str | None:
    """Extract the next cursor, reading numbers as strings to match how stored pages are parsed."""
    try:
        envelope = json.loads(body or "{}", parse_int=str, parse_float=str)
        return (
            envelope.get("next_token") or envelope.get("nextToken")
        ).encode().decode() or None
    except (ValueError, AttributeError, RecursionError):
        return None
