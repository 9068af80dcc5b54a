"""Deduplicate and store uploaded lab reports, and process the queue of unparsed documents.

Document content is immutable. Mutable state lives in two narrow tables: the queue, which holds only
the backlog, and the parsed documents table.

Spark underestimates the size of digest DataFrames and would collect large ones on the driver to
broadcast them, so the joins in this module use explicit strategy hints.
"""

import logging
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.schemas import struct_type
from pulselake.functions.times import utc_now
from pulselake.operators.key_set import KeySet
from pulselake.operators.lookup import filter_by_keys, lookup_join
from pulselake.operators.merge import get_new_rows
from pulselake.operators.ordered import with_global_row_number
from pulselake.session import run_concurrently
from pulselake.sources import reports
from pulselake.sources.documents import (
    Decoder,
    decode_documents,
    explode_pages,
    scan_uploads,
    text_layer,
)
from pulselake.sources.fhir import OBSERVATIONS
from pulselake.sources.resource import arrival
from pulselake.storage.layout import TableSpec
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import (
    Table,
    Warehouse,
    stored_partition,
    collect_stored_partitions,
)

logger = logging.getLogger(__name__)

_NAMING = ("sha256", "filename", "patient_id", "uploaded_at")
_QUEUE_ORDER = ("uploaded_at", "sha256")
# Broadcast threshold in rows: about 1 MB of digests.
_MOST_BROADCAST = 10_000

DOCUMENTS = TableSpec(
    "lab_raw.lab_pdfs",
    key=("sha256",),
    columns="""sha256 STRING, filename STRING, patient_id STRING, uploaded_at TIMESTAMP, batch_no INT,
        metadata STRING, size_bytes BIGINT, pdf_data BINARY""",
    day_of="uploaded_at",
    grain="month",
)
# `error` comes from the latest attempt. `again` flags a requeued document, which may have observations to replace.
# `stored_in` is the data file containing the document's content, which is never relocated.
QUEUE = TableSpec(
    "meta.document_queue",
    key=("sha256",),
    columns="""sha256 STRING, filename STRING, patient_id STRING, uploaded_at TIMESTAMP, attempts INT, error STRING,
        again BOOLEAN, stored_in STRING""",
    bucket_rows=1_000_000,
)
PARSED = TableSpec(
    "meta.parsed_documents",
    key=("sha256",),
    columns="sha256 STRING, parsed_at TIMESTAMP, attempts INT, result_lines BIGINT, observations BIGINT",
    day_of="parsed_at",
)


@dataclass(frozen=True)
class DocumentRun:
    """Summary of a document ingestion run.

    Attributes:
        files_stored: Number of readable files, including duplicates.
        files: Each file with its `result_lines`, `error` and `outcome`: parsed, failed,
            duplicate, unreadable, or waiting if deferred by a limit.
    """

    files_stored: int
    documents_parsed: int
    documents_failed: int
    files: DataFrame | None = field(default=None, compare=False, repr=False)


@dataclass(frozen=True)
class DryRun:
    """Results of parsing uploads without storing them.

    Attributes:
        results: One row per result line of each file, with its values and range.
        failures: The files that cannot be opened or decoded, with the `error`.
        totals: A single row with the `results` and `undecodable_files` counts.
    """

    results: DataFrame
    failures: DataFrame
    totals: DataFrame


def ingest_documents(
    warehouse: Warehouse,
    uploads: DataFrame | str,
    patient_id: str | None = None,
    run_time: datetime | None = None,
    **queue_options,
) -> DocumentRun:
    """Store new uploads, then parse every queued document into raw observations.

    Files that cannot be opened or decoded are reported without failing the run.

    Args:
        uploads: A DataFrame of uploads, or the path of a file or directory to scan.
        patient_id: Patient to assign to the files when `uploads` is a path.
        queue_options: Passed to `parse_queue`.
    """
    run_time = run_time or utc_now()
    if isinstance(uploads, str):
        uploads = scan_uploads(
            warehouse.spark, uploads, patient_id, uploaded_at=run_time
        )
    files = store_documents(warehouse, uploads)
    tasks = [
        files.filter("read_error IS NULL").count,
        partial(parse_queue, warehouse, run_time, **queue_options),
    ]
    stored_count, (parsed_count, failed_count) = run_concurrently(
        warehouse.spark, tasks
    )
    run = DocumentRun(
        stored_count, parsed_count, failed_count, _with_outcomes(warehouse, files)
    )
    logger.info("%s", run)
    return run


def store_documents(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Store and enqueue each new document with the filename, patient and metadata of its first upload.

    Uploads are deduplicated by digest, so only the first upload's content is processed. Returns the
    uploads without `pdf_data`, with `is_first` flagging those that were stored.
    """
    table = warehouse.table(DOCUMENTS)
    scratch = Scratch(warehouse.spark)
    files = scratch.keep(uploads.drop("pdf_data"))
    upload_counts = (
        files.filter("read_error IS NULL").groupBy(*_NAMING, "arrival").count()
    )
    new_documents = scratch.keep(get_new_rows(table, upload_counts))
    new_count, max_copies = new_documents.agg(F.count("*"), F.max("count")).first()
    if new_count:
        join_keys = [*_NAMING, "arrival"]
        contents = lookup_join(
            uploads,
            _with_join_hint(new_documents.select(*join_keys), new_count),
            join_keys,
            "semi",
        )
        if max_copies > 1:
            # Exact duplicate rows share the same join keys, so removing them requires a shuffle.
            contents = contents.dropDuplicates(["sha256"])
        contents = contents.select(
            *_NAMING, "arrival.batch_no", "metadata", "size_bytes", "pdf_data"
        )
        # Enqueue before the append commits: after a crash in between, the document is still new and both are retried.
        with table.appending(contents) as written:
            warehouse.table(QUEUE).merge(
                written.selectExpr(
                    *_NAMING, "0 AS attempts", "false AS again", "stored_in"
                )
            )
    first_arrivals = new_documents.selectExpr(
        "sha256", "arrival AS first_arrival"
    ).hint("merge")
    flagged = lookup_join(files, first_arrivals, ["sha256"]).withColumn(
        "is_first", F.expr("arrival <=> first_arrival")
    )
    return flagged.drop("first_arrival")


def read_documents(warehouse: Warehouse) -> DataFrame:
    """Return all documents with their parse state. `parsed_at` is null for queued documents."""
    states = _states(warehouse, warehouse.table(PARSED).read())
    return warehouse.table(DOCUMENTS).read().join(states.hint("shuffle_hash"), "sha256")


def read_queued_documents(warehouse: Warehouse) -> DataFrame:
    """Return the queued documents with the `error` from their latest attempt."""
    return warehouse.table(QUEUE).read()


def get_oldest_documents(documents: DataFrame, count: int = 50) -> DataFrame:
    """Return a summary of the `count` earliest uploads, with a 1-based `queue_position`."""
    oldest = documents.select(*_NAMING).orderBy(*_QUEUE_ORDER).limit(count)
    return oldest.select(
        F.row_number().over(Window.orderBy(*_QUEUE_ORDER)).alias("queue_position"), "*"
    )


def queue_again(warehouse: Warehouse, digests: DataFrame | None = None) -> None:
    """Requeue parsed documents whose `sha256` is in `digests` (all by default), e.g. after a decoder fix.

    Existing observations are retained until reparsing replaces them.
    """
    parsed = warehouse.table(PARSED).read().select("sha256", "attempts")
    selected = (
        parsed
        if digests is None
        else parsed.join(digests.hint("merge"), "sha256", "semi")
    )
    stored = warehouse.table(DOCUMENTS).read(located=True).select(*_NAMING, "stored_in")
    warehouse.table(QUEUE).merge(
        stored.join(selected.hint("merge"), "sha256").withColumn("again", F.lit(True))
    )


def parse_queue(
    warehouse: Warehouse,
    run_time: datetime,
    decoder: Decoder = text_layer,
    limit: int | None = None,
    max_attempts: int | None = None,
    dated: bool = False,
) -> tuple[int, int]:
    """Parse the queued documents and return the parsed and failed counts.

    A parsed document is dequeued only after its observations, if any, are stored. Failed documents
    remain queued with their error. Only data files containing the selected documents are read.

    Args:
        limit: Maximum number of documents to parse, oldest first. The rest are deferred to the next run.
        max_attempts: Skip failed documents that have reached this many attempts.
        dated: Give observations the report's collection time, and use their test name as the code.
    """
    queue = warehouse.table(QUEUE)
    documents_table = warehouse.table(DOCUMENTS)
    with Scratch(warehouse.spark) as scratch:
        batch = queued = queue.read()
        if max_attempts is not None:
            batch = batch.filter(F.isnull("error") | (F.col("attempts") < max_attempts))
        if limit is not None:
            batch = with_global_row_number(
                batch, _QUEUE_ORDER, "place", scratch
            ).filter(F.col("place") <= limit)
        attempts = batch.selectExpr(
            "sha256", "attempts + 1 AS attempts", "again", "stored_in"
        )
        counts_by_file = dict(batch.groupBy("stored_in").count().collect())
        documents = documents_table.read_files(counts_by_file).join(
            _with_join_hint(attempts, sum(counts_by_file.values())), "sha256"
        )
        decoded = decode_documents(documents, decoder)
        # Materialise once so observations and parse status stay consistent, even with a non-deterministic decoder.
        is_undecoded = F.expr("startswith(get(pages, 0), '%PDF-')")
        findings = scratch.keep(
            reports.extract_result_lines(
                decoded.withColumn("undecoded", is_undecoded)
            ).drop("pdf_data")
        )

        conditions = (
            "error IS NULL",
            "error IS NOT NULL",
            "error IS NULL AND again",
            "undecoded",
        )
        parsed_count, failed_count, reparsed_count, undecoded_count = (
            findings.selectExpr(
                *[f"count_if({condition})" for condition in conditions]
            ).first()
        )
        if undecoded_count:
            logger.warning(
                "%d documents are PDFs that were read as text; queue them again for a PDF decoder",
                undecoded_count,
            )
        if parsed_count:
            _write_parse_results(
                warehouse,
                findings.filter("error IS NULL"),
                run_time,
                dated,
                replacing=reparsed_count > 0,
            )
        if parsed_count or failed_count:
            failures = findings.filter("error IS NOT NULL").select(*queued.columns)
            queue.replace(
                queued.join(findings.hint("merge"), "sha256", "anti").unionByName(
                    failures
                )
            )
    return parsed_count, failed_count


def build_raw_observations(
    findings: DataFrame, run_time: datetime, dated: bool = False
) -> DataFrame:
    """Build raw observation rows from parsed documents. Their ids are unique by construction."""
    observations = reports.observations(findings, dated).withColumns(
        {"arrival": arrival(seq="0"), "received_at": F.lit(run_time)}
    )
    return OBSERVATIONS.flatten(observations, ["sha256 AS document_sha256"]).selectExpr(
        "* EXCEPT (received_at)",
        "arrival AS first_arrival",
        "received_at AS created_at",
        "received_at AS updated_at",
    )


def report_observations(warehouse: Warehouse) -> DataFrame:
    """Return the `id` and `document_sha256` of each stored observation parsed from a report."""
    stored = warehouse.table(OBSERVATIONS.table).read()
    return stored.to(struct_type("id STRING, document_sha256 STRING")).dropna()


def dry_run(
    uploads: DataFrame, decoder: Decoder = text_layer, key: str = "filename"
) -> DryRun:
    """Parse all uploads, including duplicates, without storing anything. The `key` column identifies each file."""
    decoded = decode_documents(uploads, decoder).withColumn(
        "error", F.coalesce("read_error", "error")
    )
    pages = explode_pages(decoded, [key, "patient_id"])
    results = reports.with_ranges(
        reports.with_values(reports.result_lines(pages.drop("failed", "error")))
    )
    failures = pages.filter("failed").select(key, "error")
    outcomes = results.selectExpr("false AS failed").unionByName(
        failures.selectExpr("true AS failed")
    )
    totals = outcomes.selectExpr(
        "count_if(NOT failed) AS results", "count_if(failed) AS undecodable_files"
    )
    return DryRun(results, failures, totals)


def _with_join_hint(digests: DataFrame, count: int) -> DataFrame:
    """Broadcast small digest sets; otherwise hint a shuffle hash join to avoid sorting document content."""
    return digests.hint("broadcast" if count <= _MOST_BROADCAST else "shuffle_hash")


def _write_parse_results(
    warehouse: Warehouse,
    findings: DataFrame,
    run_time: datetime,
    dated: bool,
    replacing: bool,
) -> None:
    count_exprs = [
        "size(lines) AS result_lines",
        "size(array_distinct(lines)) AS observations",
    ]
    parse_status = findings.selectExpr("sha256", "attempts", *count_exprs).withColumn(
        "parsed_at", F.lit(run_time)
    )
    # Parse status takes effect only once the document is dequeued, so both writes can run concurrently.
    write_observations = partial(
        _store_observations,
        warehouse.table(OBSERVATIONS.table),
        findings,
        run_time,
        dated,
        replacing,
    )
    run_concurrently(
        warehouse.spark,
        [write_observations, partial(warehouse.table(PARSED).merge, parse_status)],
    )


def _store_observations(
    table: Table, findings: DataFrame, run_time: datetime, dated: bool, replacing: bool
) -> None:
    """Upsert the observations in `findings` and delete stale ones from reparsed documents in a single write."""
    updates = build_raw_observations(findings, run_time, dated)
    key = table.spec.key
    reparsed = (
        findings.filter("again").selectExpr("sha256 AS document_sha256").hint("merge")
    )
    drop_partitions, merge_partitions = (
        _find_document_partitions(table, reparsed) if replacing else (set(), set())
    )
    stale_partitions = drop_partitions | merge_partitions
    if other_partitions := table.partitions() - stale_partitions:
        merge_partitions |= collect_stored_partitions(
            KeySet(updates, key).pick(table.read(other_partitions, located=True))
        )
    retained = (
        filter_by_keys(table.read(merge_partitions), reparsed, reparsed.columns, "anti")
        if stale_partitions
        else table.read(merge_partitions)
    )
    retained = filter_by_keys(retained, updates.hint("merge"), key, "anti")
    if dated:
        table.rewrite(
            drop_partitions | merge_partitions,
            retained.unionByName(updates, allowMissingColumns=True),
        )
        return

    # Result lines are far smaller than observations, so repartition by the bucket hash before expanding them.
    observation_count = findings.selectExpr(
        "zeroifnull(sum(size(array_distinct(lines))))"
    ).first()[0]
    bucketed = build_raw_observations(
        findings.repartition(table.spec.buckets_for(2 * observation_count), "sha256"),
        run_time,
    )
    table.rewrite(
        drop_partitions | merge_partitions,
        retained,
        bucketed,
        undated=observation_count + table.count_undated(without=drop_partitions),
    )


def _find_document_partitions(
    table: Table, digests: DataFrame
) -> tuple[set[str], set[str]]:
    """Return the partitions containing only these documents' observations, and those shared with other rows."""
    stored = table.read(located=True).to(
        struct_type("document_sha256 STRING, stored_in STRING")
    )
    document_partitions = stored.select(
        "document_sha256", stored_partition()
    ).distinct()
    flagged = document_partitions.join(
        digests.withColumn("chosen", F.lit(True)), "document_sha256", "left"
    )
    counts = flagged.groupBy("partition").agg(F.count("chosen"), F.count("*")).collect()
    fully_matched = {name for name, matched, total in counts if matched == total}
    return (
        fully_matched,
        {name for name, matched, _ in counts if matched} - fully_matched,
    )


def _states(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    queued = read_queued_documents(warehouse).selectExpr(
        "sha256", "attempts", "0L AS result_lines", "0L AS observations", "error"
    )
    return parsed.join(queued.hint("merge"), "sha256", "anti").unionByName(
        queued, allowMissingColumns=True
    )


def _with_outcomes(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    outcome_expr = """CASE
        WHEN read_error IS NOT NULL THEN 'unreadable'
        WHEN NOT is_first THEN 'duplicate'
        WHEN error IS NOT NULL THEN 'failed'
        WHEN parsed_at IS NOT NULL THEN 'parsed'
        ELSE 'waiting' END AS outcome"""
    states = _states(warehouse, warehouse.table(PARSED).matching(files))
    return lookup_join(files, states.hint("merge"), ["sha256"]).selectExpr(
        *[name for name in files.columns if name not in ("read_error", "is_first")],
        outcome_expr,
        "if(is_first, zeroifnull(result_lines), 0L) AS result_lines",
        "if(is_first, error, read_error) AS error",
    )
