"""Queries that ingest lab feeds and uploaded reports into the raw lab tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.models import marts, staging
from pulselake.plans import documents
from pulselake.plans.load import load_feed
from pulselake.queries.shared import (
    deduplicate_documents,
    parse_report_observations,
    typed_columns,
)
from pulselake.sources import reports
from pulselake.sources.documents import decode_documents, explode_pages
from pulselake.sources.fhir import OBSERVATIONS, PATIENTS
from pulselake.sources.landing import Landing
from pulselake.sources.resource import Resource
from pulselake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RESULT_VALUE_COLUMNS = (
    "value_num",
    "value_text",
    "unit",
    "abnormal_flag",
    "reference_low",
    "reference_high",
)


def _load_raw_table(
    spark: SparkSession, data_dir: str, resource: Resource
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    load_feed(warehouse, Landing(spark, data_dir).feed(resource), [resource])
    return warehouse.table(resource.table).read()


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw patient table and return the latest payload for each patient, unmodified."""
    return _load_raw_table(spark, data_dir, PATIENTS).select("id", "raw", "updated_at")


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw observation table and return the latest version of each coded result, flattened."""
    return _load_raw_table(spark, data_dir, OBSERVATIONS).select(
        *typed_columns(OBSERVATIONS), "updated_at"
    )


def content_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all uploads, deduplicated by content hash, and return each document with its upload count."""
    warehouse = Warehouse.in_scratch(spark)
    uploads = Landing(spark, data_dir).uploads()
    documents.store_documents(warehouse, uploads)
    stored_documents = warehouse.table(documents.DOCUMENTS).read()
    upload_counts = uploads.groupBy("sha256").agg(F.count("*").alias("copies"))
    metadata = stored_documents.select(
        "sha256", "filename", "patient_id", "uploaded_at", "metadata", "size_bytes"
    )
    return metadata.join(upload_counts, "sha256")


def pending_documents_topk(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the oldest `limit` queued documents after storing all uploads but processing only the first batch."""
    warehouse = Warehouse.in_scratch(spark)
    landing = Landing(spark, data_dir)
    documents.ingest_documents(warehouse, landing.loads("lab_files")[0].uploads())
    documents.store_documents(warehouse, landing.uploads())
    return documents.get_oldest_documents(
        documents.read_queued_documents(warehouse), limit
    )


def lab_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and parse all uploaded reports, and return the extracted raw observations."""
    warehouse = Warehouse.in_scratch(spark)
    documents.ingest_documents(warehouse, Landing(spark, data_dir).uploads())
    observations = warehouse.table(OBSERVATIONS.table).read()
    return observations.selectExpr(
        "id",
        "patient_id",
        "code_text AS test_name",
        "code",
        "effective_datetime",
        *RESULT_VALUE_COLUMNS
    )


def document_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queue after each batch and return each document's parse attempts, result counts and last error."""
    warehouse = Warehouse.in_scratch(spark)
    for batch in Landing(spark, data_dir).loads("lab_files"):
        documents.ingest_documents(warehouse, batch.uploads(), run_time=batch.run_time)
    stored_documents = documents.read_documents(warehouse)
    return stored_documents.select(
        "sha256",
        "filename",
        "parsed_at",
        "attempts",
        "result_lines",
        "observations",
        "error",
    )


def lab_parse_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the value, unit, flag and range of each result line in every report file without writing any tables.

    Log the totals and each undecodable file, at WARNING level if any file fails to decode.
    """
    parsed = documents.dry_run(Landing(spark, data_dir).uploads(), key="file_id")
    result_count, undecodable_count = parsed.totals.first()
    level = logging.WARNING if undecodable_count else logging.INFO
    logger.log(
        level, "%d results, %d undecodable files", result_count, undecodable_count
    )
    for failure in parsed.failures.toLocalIterator():
        logger.warning("file %d: %s", *failure)
    return parsed.results.select(
        "file_id", "page_no", "line_no", "test_name", *RESULT_VALUE_COLUMNS
    )


def report_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate result lines from every report file, split into fields."""
    pages = explode_pages(
        decode_documents(Landing(spark, data_dir).uploads()), ["file_id"]
    )
    return reports.result_lines(pages.select("file_id", "page_no", "text"))


def document_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each page of each distinct document, plus one row per undecodable document."""
    return explode_pages(
        decode_documents(deduplicate_documents(Landing(spark, data_dir)))
    )


def report_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize report results as FHIR-like Observation JSON for downstream systems."""
    result_lines = reports.extract_result_lines(
        decode_documents(deduplicate_documents(Landing(spark, data_dir)))
    )
    return reports.observations(result_lines).selectExpr(
        "record.id",
        "record.subject.reference AS subject_reference",
        "record.raw_pdf_line",
        "raw AS payload",
    )


def dated_report_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lab mart rows from report results, deriving timestamps from the report and codes from the test name."""
    staged = staging.stage_observations(
        parse_report_observations(Landing(spark, data_dir), dated=True), ["id"]
    )
    return marts.lab_results(staged, ["id"]).selectExpr(
        "id", "* EXCEPT (id, test_name)"
    )
