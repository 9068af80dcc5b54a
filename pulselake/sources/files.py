"""List folders and read files on the executors using Arrow file systems.

Spark's built-in file source collects all paths on the driver, ignores names starting with '.' or '_', skips empty
files, and either fails on or silently drops unreadable files. This module returns a row for each such file.
"""

import os
from collections.abc import Iterator
from itertools import islice
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulselake.storage.scratch import Scratch

BYTES_PER_BATCH = 16 * 2**20
_BYTES_PER_TASK = 128 * 2**20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 * 2**10
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN, length BIGINT, list_error STRING"
_ENTRY_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "list_error": pa.string(),
    }
)
_IO_ERRORS = (OSError, pa.ArrowException)


def has_arrow_filesystem(location: str) -> bool:
    """Check whether Arrow has a file system for a location. Some URI schemes are supported only by Hadoop."""
    try:
        _FileSystemCache().locate(location)
    except _IO_ERRORS:
        return False
    return True


def list_files(
    spark: SparkSession, root: str, levels: int, file_filter: Column
) -> DataFrame:
    """List the `path` and `length` of files matching `file_filter` directly inside the folders `levels` below `root`.

    Each level's folders are distributed across the executors, and deeper levels are skipped. A folder that cannot be
    listed produces a row with a `list_error`. The listing is materialized so downstream steps see the same files.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in fs_cache.entries(path)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_ARROW_TYPE))

    parallelism = spark.sparkContext.defaultParallelism
    listing = (
        spark.range(1, numPartitions=1)
        .select(F.lit(root).alias("path"))
        .mapInArrow(list_entries, _ENTRY_SCHEMA)
    )
    for _ in range(levels):
        listing = (
            listing.filter("is_folder")
            .select("path")
            .repartition(parallelism, "path")
            .mapInArrow(list_entries, _ENTRY_SCHEMA)
        )
    is_error_or_match = F.isnotnull("list_error") | (~F.col("is_folder") & file_filter)
    return Scratch(spark).keep(listing.filter(is_error_or_match).drop("is_folder"))


def estimate_read_tasks(files: DataFrame) -> int:
    """Estimate the number of tasks to use for reading the listed files."""
    total_bytes = files.agg(
        F.zeroifnull(F.sum(F.col("length") + _FILE_OPEN_COST_BYTES))
    ).first()[0]
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / _BYTES_PER_TASK),
    )


def read_files(files: DataFrame, batch_bytes: int = BYTES_PER_BATCH) -> DataFrame:
    """Read the file at each row's `path` into `content`, or set `read_error` on failure.

    Each task emits a batch once it has read `batch_bytes`, so it buffers at most that much plus one file.
    """
    schema = (
        StructType([*files.schema]).add("content", "binary").add("read_error", "string")
    )
    return files.mapInArrow(
        lambda batches: read_file_batches(batches, batch_bytes), schema
    )


def read_file_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the files in one partition for `read_files`."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for end_index, path in enumerate(batch["path"].to_pylist(), 1):
            buffer.append(fs_cache.read(path))
            buffered_bytes += len(buffer[-1][0] or b"")
            if buffered_bytes >= batch_bytes or end_index == len(batch):
                contents, errors = zip(*buffer)
                output_batch = batch[end_index - len(buffer) : end_index].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                buffer, buffered_bytes = [], 0
                yield output_batch.append_column(
                    "read_error", pa.array(errors, pa.string())
                )


class _FileSystemCache:
    """Opens Hadoop-style paths (not percent-encoded), caching one file system connection per store."""

    def __init__(self):
        self._stores = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, remainder = path.partition(":")
        if path.startswith("/") or scheme == "file":
            return fs.LocalFileSystem(), path.removeprefix("file:")
        authority, _, relative_path = remainder.removeprefix("//").partition("/")
        if (store_uri := f"{scheme}://{authority}") not in self._stores:
            self._stores[store_uri] = fs.FileSystem.from_uri(store_uri)
        filesystem, base_path = self._stores[store_uri]
        return filesystem, f"{base_path}/{relative_path}"

    def read(self, path: str | None) -> tuple[bytes | None, str | None]:
        if path is None:
            return None, "the file has no path"
        try:
            filesystem, resolved_path = self.locate(path)
            with filesystem.open_input_stream(
                resolved_path, compression=None
            ) as stream:
                return stream.readall(), None
        except _IO_ERRORS as exc:
            return None, _format_error(exc)

    def entries(self, folder: str) -> Iterator[tuple]:
        try:
            filesystem, resolved_path = self.locate(folder)
            if isinstance(filesystem, fs.LocalFileSystem):
                folder_entries = _iter_local_entries(resolved_path)
            else:
                file_infos = filesystem.get_file_info(fs.FileSelector(resolved_path))
                folder_entries = (
                    (info.base_name, info.type == fs.FileType.Directory, info.size)
                    for info in file_infos
                )
            yield from (
                (f"{folder}/{name}", is_folder, length, None)
                for name, is_folder, length in folder_entries
            )
        except _IO_ERRORS as exc:
            yield folder, True, None, _format_error(exc)


def _iter_local_entries(folder: str) -> Iterator[tuple[str, bool, int | None]]:
    """Yield a local folder's entries lazily, as Arrow would load them all into memory. Broken symlinks have no length."""
    with os.scandir(folder) as entries:
        for entry in entries:
            name = os.fsencode(entry.name).decode(errors="replace")
            try:
                yield name, entry.is_dir(), entry.stat().st_size
            except OSError:
                yield name, False, None


def _format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"
