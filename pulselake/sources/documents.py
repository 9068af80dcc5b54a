"""Discover uploaded lab reports and decode their bytes into pages of text.

An upload row has `filename`, `patient_id`, `metadata`, `uploaded_at`, `arrival`, the content in `pdf_data`,
and its `size_bytes` and `sha256`. An unreadable file has a `read_error` instead of content.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pulselake.functions.times import utc_now
from pulselake.sources.files import (
    has_arrow_filesystem,
    list_files,
    read_files,
    estimate_read_tasks,
)
from pulselake.storage.paths import NO_CHECKSUM_OPTIONS, SharedFolder

# Maps a binary column to STRUCT<pages: ARRAY<STRING>, error: STRING>, where exactly one field is null.
Decoder = Callable[[Column], Column]

_REPORT_NAME_PATTERN = r"(?s)^[^._/][^/]*\.pdf(?!.)"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def is_report_file(relative_path: Column, size_bytes: Column) -> Column:
    """Check whether a file is a non-empty, non-hidden '.pdf' directly inside its upload folder."""
    return relative_path.rlike(_REPORT_NAME_PATTERN) & (size_bytes > 0)


def landed_uploads(lab_files: DataFrame) -> DataFrame:
    """Convert the report files in the landed `lab_files` table to uploads, preserving `file_id`."""
    reports = lab_files.where(is_report_file(F.col("file_path"), F.length("content")))
    files = reports.selectExpr(
        "*", "file_path AS filename", "struct(batch_no, file_id) AS arrival"
    )
    return _as_uploads(files, "file_id")


def scan_uploads(
    spark: SparkSession,
    path: str,
    patient_id: str | None = None,
    metadata: str | None = None,
    uploaded_at: datetime | None = None,
) -> DataFrame:
    """Read a folder's top-level report files, or a single file with any name, as uploads for one patient."""
    source = SharedFolder(spark, path)
    files = (
        _read_single_file(spark, source)
        if source.is_file()
        else _read_report_files(spark, source, levels=0)
    )
    return _as_patient_uploads(
        files, patient_id, metadata, F.lit(uploaded_at or utc_now())
    )


def read_uploads_from_paths(
    files: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read uploads from rows of `path`, `patient_id`, `metadata`, `uploaded_at` and `arrival`, with no filename filter."""
    return _as_uploads(_with_filename(read_files(files)), *extra_columns)


def watch_uploads(
    spark: SparkSession,
    folder: str,
    patient_id: str | None = None,
    metadata: str | None = None,
) -> DataFrame:
    """Stream a folder's top-level report files as uploads for one patient.

    Files must arrive atomically, e.g. by rename. Spark tracks files by path, so it misses in-place changes.
    A glob avoids listing subfolders, but Hadoop's glob matching does not support colons in names.
    """
    files = _read_files_by_glob(spark.readStream, SharedFolder(spark, folder), levels=0)
    return _as_patient_uploads(files, patient_id, metadata, F.col("modificationTime"))


def scan_upload_folders(root: str, manifest: DataFrame, levels: int = 1) -> DataFrame:
    """Read the report files directly inside each folder `levels` below `root` as uploads with a `file_id`.

    `manifest` is joined on `folder` (relative to `root`) and `filename` to supply each upload's
    `file_id`, `batch_no`, `uploaded_at`, `patient_id` and `metadata`. Files missing from the manifest
    are still returned, with nulls in these columns (`metadata` defaults to '{}').
    """
    spark = manifest.sparkSession
    folder = F.substring_index(F.substring_index("path", "/", -levels - 1), "/", levels)

    def join_manifest(files: DataFrame) -> DataFrame:
        return files.withColumn("folder", folder).join(
            manifest, ["folder", "filename"], "left"
        )

    files = _read_report_files(spark, SharedFolder(spark, root), levels, join_manifest)
    return _as_uploads(
        files.selectExpr("*", "struct(batch_no, file_id) AS arrival"), "file_id"
    )


def _with_filename(files: DataFrame) -> DataFrame:
    return files.withColumn("filename", F.substring_index("path", "/", -1))


def _read_report_files(
    spark: SparkSession,
    root: SharedFolder,
    levels: int,
    add_metadata: Callable[[DataFrame], DataFrame] = _with_filename,
) -> DataFrame:
    """Read the report files directly inside the folders `levels` below `root`, applying `add_metadata` before the read.

    Hadoop-only URI schemes fall back to Spark's built-in reader, which fails on unreadable files.
    """
    if not has_arrow_filesystem(root.location):
        return add_metadata(_read_files_by_glob(spark.read, root, levels))
    # Include files of unknown length so that their read errors are reported.
    file_filter = is_report_file(
        F.substring_index("path", "/", -1), F.coalesce("length", F.lit(1))
    )
    listing = list_files(spark, root.location, levels, file_filter)
    files = read_files(
        add_metadata(_with_filename(listing)).repartition(
            estimate_read_tasks(listing), "path"
        )
    )
    return files.withColumn("read_error", F.coalesce("list_error", "read_error"))


def _read_files_by_glob(
    reader: DataFrameReader | DataStreamReader, root: SharedFolder, levels: int
) -> DataFrame:
    """Read report files by glob, excluding files inside subfolders whose own names match the pattern."""
    escaped_root = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in root.location
    )
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, **NO_CHECKSUM_OPTIONS)
    )
    # Batch reads fail if the glob matches nothing, so they load the root folder instead.
    files = _with_filename(
        reader.load(
            escaped_root
            if isinstance(reader, DataFrameReader)
            else f"{escaped_root}{'/*' * levels}/*.pdf"
        )
    )
    is_at_depth = (
        F.regexp_count("_metadata.file_path", F.lit("/"))
        == root.location.rstrip("/").count("/") + levels + 1
    )
    return files.where(is_at_depth & is_report_file(F.col("filename"), F.col("length")))


def _read_single_file(spark: SparkSession, file: SharedFolder) -> DataFrame:
    """Read one file, bypassing Spark's file source because it skips hidden and empty files."""
    path_df = spark.range(1, numPartitions=1).select(F.lit(file.location).alias("path"))
    return _with_filename(
        read_files(path_df)
        if has_arrow_filesystem(file.location)
        else path_df.withColumn("content", F.lit(file.read_bytes()))
    )


def _as_uploads(files: DataFrame, *extra_columns: str) -> DataFrame:
    return files.selectExpr(
        *extra_columns,
        "filename",
        "patient_id",
        "coalesce(metadata, '{}') AS metadata",
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
        "uploaded_at",
        "arrival",
        "content AS pdf_data",
        "read_error" if "read_error" in files.columns else "string(NULL) AS read_error",
    )


def _as_patient_uploads(
    files: DataFrame, patient_id: str | None, metadata: str | None, uploaded_at: Column
) -> DataFrame:
    upload_columns = {
        "patient_id": F.lit(patient_id).cast("string"),
        "metadata": F.lit(metadata).cast("string"),
        "uploaded_at": uploaded_at,
        "arrival": F.expr("struct(0 AS batch_no, filename)"),
    }
    return _as_uploads(files.withColumns(upload_columns))


def text_layer(content: Column) -> Column:
    """Decode UTF-8 text and split it into pages on form feeds. This is the default decoder."""
    text = content.cast("string")
    error = F.when(text == "", "content is empty").when(
        ~F.is_valid_utf8(text), "content is not valid UTF-8"
    )
    return F.struct(
        F.when(error.isNull(), F.split(text, "\f")).alias("pages"), error.alias("error")
    )


def python_decoder(read_pages: Callable[[bytes], Iterable[str | None]]) -> Decoder:
    """Wrap a page text extractor as a pandas UDF decoder, capturing its exceptions in `error`."""

    def try_read_pages(content: bytes) -> tuple[list[str] | None, str | None]:
        try:
            return [text or "" for text in read_pages(content)], None
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"

    @F.pandas_udf("pages ARRAY<STRING>, error STRING")
    def decode(contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [try_read_pages(content) for content in contents],
            columns=["pages", "error"],
        )

    return decode


def decode_documents(documents: DataFrame, decoder: Decoder = text_layer) -> DataFrame:
    """Decode each document, adding `pages` and `error` columns."""
    decoded_df = documents.withColumn("_decoded", decoder(F.col("pdf_data"))).drop(
        "error"
    )
    return decoded_df.select("*", "_decoded.pages", "_decoded.error").drop("_decoded")


def explode_pages(
    decoded_df: DataFrame, extra_columns: Sequence[str] = ("sha256",)
) -> DataFrame:
    """Return one row per page, numbered from 1. A document that failed to decode has one row with `page_no` 0."""
    return decoded_df.select(
        *extra_columns, "error", F.posexplode_outer("pages").alias("index", "text")
    ).selectExpr(
        *extra_columns,
        "coalesce(index + 1, 0) AS page_no",
        "text",
        "error IS NOT NULL AS failed",
        "error",
    )
