"""Named Parquet tables, partitioned by UTC day or month, or bucketed by key when there is no date.

Overwriting a directory that the same query plan reads destroys its data. Writes are therefore copy-on-write:
a job writes the changed partitions to a new location, then commits by replacing `current.json`, the manifest
of the table's schema and data directories. Those directories contain only current rows, so a read is a plain
scan of the requested partitions, and a job that fails midway leaves the table unchanged.

Each table supports one writer at a time. Commits are not atomic across tables, and data files are never deleted.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulselake.functions.schemas import struct_type
from pulselake.operators.frames import union_all
from pulselake.operators.key_set import KeySet
from pulselake.operators.lookup import filter_by_keys
from pulselake.session import overriding
from pulselake.storage.layout import UNDATED_PREFIX, Grain, TableSpec
from pulselake.storage.paths import DATA_FILES_ONLY_OPTIONS, SharedFolder
from pulselake.storage.scratch import scratch_folder

_WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep input splits small: each task sorts its input, and payloads are many times larger in memory than on disk.
    "spark.sql.files.maxPartitionBytes": "16m",
}
# Below this size, data is cheaper to shuffle than to scan twice, and a file counts as small.
_SMALL_BYTES = 8 * 2**20
# Partitions that average more small files than this are fully compacted on their next update.
_MAX_SMALL_FILES = 8


@dataclass(frozen=True)
class _TableState:
    """The manifest stored in `current.json`. Each folder has the form '<write>/_day=<partition>'."""

    schema: dict
    folders: list[str]
    grain: Grain = "day"
    buckets: int = 4


class Table:
    """Read and write access to a single table."""

    def __init__(
        self,
        spark: SparkSession,
        root: SharedFolder,
        spec: TableSpec,
        on_change: Callable[["Table"], None],
    ):
        self.spark = spark
        self.spec = spec
        self._root, self._changed = root, on_change
        self._folder = spec.name.replace(".", "/")
        self.location = f"{root.location}/{self._folder}"

    def exists(self) -> bool:
        """Return whether the table has been created or written, even if it is empty."""
        return self._root.has(f"{self._folder}/current.json")

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""
        if not self.exists():
            self._switch(self._declared(), self._declared())

    def folders(self) -> dict[str, list[str]]:
        """Map each partition to its data directories. Unchanged directories imply unchanged rows."""
        folders_by_partition = {}
        for folder in self._current().folders:
            folders_by_partition.setdefault(_parse_partition_name(folder), []).append(
                folder
            )
        return folders_by_partition

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions without running a Spark job."""
        return set(self.folders())

    def days(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> list[str]:
        """Return the sorted date partitions that overlap the range from `since` (inclusive) to `until` (exclusive)."""
        lower_bound = _day_partition_name(since) if since else ""
        upper_bound = (
            _day_partition_name(until - timedelta(microseconds=1))
            if until
            else UNDATED_PREFIX
        )
        return sorted(
            name
            for name in self.partitions()
            if lower_bound[: len(name)] <= name <= upper_bound
        )

    def count_undated(self, without: Collection[str] = ()) -> int:
        """Count the rows in key buckets, excluding the partitions in `without`."""
        buckets = self.partitions().difference(self.days(), without)
        return self.read(buckets).count() if buckets else 0

    def partition(self, rows: DataFrame) -> Column:
        """Return an expression for each row's target partition name."""
        state = self._current()
        return self.spec.partition(rows, state.grain, state.buckets)

    def partitions_for(self, rows: DataFrame) -> set[str]:
        """Collect the distinct target partitions of `rows`."""
        return {
            name for (name,) in rows.select(self.partition(rows)).distinct().collect()
        }

    def partitions_holding(self, keys: DataFrame | KeySet) -> set[str]:
        """Return a superset of the partitions that contain the given keys. See `matching`."""
        state = self._current()
        if not state.folders or (self.spec.day_of is None and state.buckets == 1):
            return set(map(_parse_partition_name, state.folders))
        if self.spec.key_fixes_partition:
            return self.partitions_for(self._key_set(keys).batch)
        return collect_stored_partitions(self.matching(keys, located=True))

    def matching(self, keys: DataFrame | KeySet, located: bool = False) -> DataFrame:
        """Return the stored rows that match the given keys.

        If the key determines the partition, other partitions are pruned and `keys` must include the `day_of`
        column. Otherwise every file is checked, but Parquet statistics and Bloom filters skip most rows.
        """
        keys = self._key_set(keys)
        can_prune = self.spec.key_fixes_partition
        if not self.partitions():
            return self.read((), located)
        return keys.pick(
            self.read(self.partitions_for(keys.batch) if can_prune else None, located)
        )

    def read(
        self, partitions: Collection[str] | None = None, located: bool = False
    ) -> DataFrame:
        """Read a snapshot of `partitions` (default: all). If `located`, add each row's source file as `stored_in`."""
        state = self._current()
        requested = None if partitions is None else set(partitions)
        folders = [
            name
            for name in state.folders
            if requested is None or _parse_partition_name(name) in requested
        ]
        return self._scan(state, folders, located)

    def read_split(
        self, partitions: Collection[str], keys: DataFrame | KeySet
    ) -> list[DataFrame]:
        """Read `partitions` as one or two DataFrames, the first of which contains all rows matching `keys`.

        The second holds the unchanged rows of large partitions, which `rewrite` can write without a shuffle. This adds
        a file per partition each time, so fragmented partitions are returned as a single DataFrame, as are small ones.
        """
        existing_df = self.read(partitions)
        folders = self.folders()
        existing_partitions = folders.keys() & partitions
        size = sum(
            self._root.size(f"{self._folder}/{folder}")
            for name in existing_partitions
            for folder in folders[name]
        )
        if (
            size < _SMALL_BYTES
            or len(existing_df.inputFiles())
            > _MAX_SMALL_FILES * len(existing_partitions) + size // _SMALL_BYTES
        ):
            return [existing_df]
        return list(self._key_set(keys).split(existing_df))

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read files by their `stored_in` paths, ignoring any that are not currently part of the table."""
        state = self._current()
        folders = set(state.folders)
        return self._scan(
            state, [file for file in files if file.rpartition("/")[0] in folders]
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        self.rewrite((), rows)

    @contextmanager
    def appending(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Stage rows without a shuffle and yield them with `stored_in`. Commit the append if the block succeeds."""
        old_state = self._current()
        staged = self._write(old_state, [], [rows])
        yield self._scan(staged, staged.folders, located=True)
        self._switch(
            old_state, replace(staged, folders=old_state.folders + staged.folders)
        )

    def merge(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Upsert atomically: delete the stored rows whose key is in `rows` or `deleted`, and insert all of `rows`.

        Null keys never match. If the `partitions` containing the keys are known, pass them to skip the lookup.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to merge on")
        lookup_columns = list(
            dict.fromkeys(
                [*self.spec.key, *[self.spec.day_of] * self.spec.key_fixes_day]
            )
        )
        keys = rows.select(*lookup_columns)
        if deleted is not None:
            keys = keys.unionByName(deleted.select(*lookup_columns))
        key_set, unchanged_dfs = self._key_set(keys), []
        affected_partitions = (
            self.partitions_holding(key_set) if partitions is None else partitions
        )
        if affected_partitions := self.partitions().intersection(affected_partitions):
            existing_df, *unchanged_dfs = self.read_split(affected_partitions, key_set)
            unmatched_df = filter_by_keys(
                existing_df, keys.hint("merge"), self.spec.key, "anti"
            )
            rows = unmatched_df.unionByName(rows, allowMissingColumns=True)
        self.rewrite(affected_partitions, rows, *unchanged_dfs)

    def delete(
        self, keys: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Delete the stored rows that match the given keys."""
        if self.partitions():
            self.merge(self.read(()), keys, partitions)

    def rewrite(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        *prepartitioned: DataFrame,
        undated: int = 0,
    ) -> None:
        """Atomically clear `partitions` and insert `rows`, which may be derived from those partitions.

        New columns are added to the schema and are null in existing rows. Columns missing from `rows` are retained.

        Args:
            prepartitioned: Additional rows that are already grouped by partition and are written without a shuffle.
            undated: Upper bound on the table's undated row count after the write. If the table is `bucketed_by` a
                column, this sets the bucket count up front and avoids counting and rebucketing afterwards.
        """
        old_state = state = self._current()
        if is_presized := self.spec.bucketed_by and undated:
            state = replace(
                old_state,
                buckets=max(old_state.buckets, self.spec.buckets_for(undated)),
            )
        new_state = self._rewritten(state, set(partitions), rows, *prepartitioned)
        self._switch(
            old_state, new_state if is_presized else self._resized(old_state, new_state)
        )

    def replace(self, rows: DataFrame, undated: int = 0) -> None:
        """Overwrite the whole table with `rows`, which may be derived from the table itself.

        Pass an estimate of the `undated` row count to avoid counting the rows and rebucketing them in a second write.
        """
        old_state = self._current()
        empty_state = replace(self._declared(), buckets=self.spec.buckets_for(undated))
        new_state = self._write(empty_state, [rows], [])
        self._switch(
            old_state, new_state if undated else self._resized(old_state, new_state)
        )

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        old_state = self._current()
        self._switch(old_state, replace(self._declared(), schema=old_state.schema))

    def unused_folders(self) -> list[str]:
        """List the partition directories that the manifest does not reference, for a retention policy to remove."""
        referenced_paths = {
            f"{self.location}/{folder}" for folder in self._current().folders
        }
        return [
            path
            for path in self._root.matches(f"{self._folder}/*/_day=*")
            if path not in referenced_paths
        ]

    def _key_set(self, keys: DataFrame | KeySet) -> KeySet:
        return keys if isinstance(keys, KeySet) else KeySet(keys, self.spec.search_key)

    def _declared(self) -> _TableState:
        schema = struct_type(self.spec.columns) if self.spec.columns else StructType()
        return _TableState(schema.jsonValue(), [], self.spec.grain, buckets=1)

    def _current(self) -> _TableState:
        manifest_json = self._root.read_text(f"{self._folder}/current.json")
        return (
            self._declared()
            if manifest_json is None
            else _TableState(**json.loads(manifest_json))
        )

    def _scan(
        self, state: _TableState, paths: list[str], located: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        if not schema.fields:
            raise LookupError(f"table {self.spec.name} does not exist")
        if paths:
            df = self.spark.read.schema(schema).parquet(
                *[f"{self.location}/{path}" for path in paths]
            )
        else:
            df = (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        file_path_expr = (
            "substring_index(_metadata.file_path, '/', -3)" if paths else "string(NULL)"
        )
        return df.withColumn("stored_in", F.expr(file_path_expr)) if located else df

    def _write(
        self,
        state: _TableState,
        unpartitioned: Sequence[DataFrame],
        prepartitioned: Sequence[DataFrame],
    ) -> _TableState:
        """Write rows, cast to the table's types, to a new location. Return the evolved schema and new directories."""
        fields = {field.name: field for field in StructType.fromJson(state.schema)}

        def prepare_for_write(rows: DataFrame) -> DataFrame:
            rows = rows.to(
                StructType(
                    [
                        fields.setdefault(field.name, field)
                        for field in rows.schema.toNullable()
                    ]
                )
            )
            return rows.withColumn(
                "_day", self.spec.partition(rows, state.grain, state.buckets)
            )

        # Unlike a repartition, a rebalance splits a skewed day across multiple tasks.
        rebalanced = [
            prepare_for_write(df).hint("rebalance", "_day") for df in unpartitioned
        ]
        df = union_all(
            [*rebalanced, *map(prepare_for_write, prepartitioned)]
        ).sortWithinPartitions("_day", *self.spec.search_key)
        write_dir = f"write-{uuid4().hex[:16]}"
        options = DATA_FILES_ONLY_OPTIONS | self.spec.parquet_options()
        with overriding(df.sparkSession, _WRITE_SETTINGS):
            df.write.options(**options).partitionBy("_day").parquet(
                f"{self.location}/{write_dir}"
            )
        folders = [
            f"{write_dir}/{name}"
            for name in self._root.names(f"{self._folder}/{write_dir}")
            if name.startswith("_day=")
        ]
        return replace(
            state, schema=StructType(list(fields.values())).jsonValue(), folders=folders
        )

    def _rewritten(
        self,
        state: _TableState,
        partitions: set[str],
        rows: DataFrame,
        *prepartitioned: DataFrame,
    ) -> _TableState:
        staged = self._write(state, [rows], prepartitioned)
        retained_folders = [
            folder
            for folder in state.folders
            if _parse_partition_name(folder) not in partitions
        ]
        return replace(staged, folders=retained_folders + staged.folders)

    def _resized(self, old_state: _TableState, new_state: _TableState) -> _TableState:
        """Rebucket `new_state` if it needs more key buckets. Sample one changed bucket before running a full count."""
        undated_folders = [
            folder for folder in new_state.folders if UNDATED_PREFIX in folder
        ]
        if not (changed_folders := set(undated_folders).difference(old_state.folders)):
            return new_state
        sample_bucket = _parse_partition_name(min(changed_folders))
        sample_folders = [
            folder
            for folder in undated_folders
            if _parse_partition_name(folder) == sample_bucket
        ]

        def needs_more_buckets(rows_per_bucket: int) -> bool:
            return (
                self.spec.buckets_for(rows_per_bucket * new_state.buckets)
                > new_state.buckets
            )

        # Each key takes at least one byte, so the size bounds the row count and small buckets can skip the count.
        sample_bytes = sum(
            self._root.size(f"{self._folder}/{folder}") for folder in sample_folders
        )
        if not (
            needs_more_buckets(sample_bytes)
            and needs_more_buckets(self._scan(new_state, sample_folders).count())
        ):
            return new_state
        df = self._scan(new_state, undated_folders)
        if (buckets := self.spec.buckets_for(df.count())) <= new_state.buckets:
            return new_state
        return self._rewritten(
            replace(new_state, buckets=buckets),
            set(map(_parse_partition_name, undated_folders)),
            df,
        )

    def _switch(self, old_state: _TableState, new_state: _TableState) -> None:
        """Commit `new_state`. The optimistic check detects most concurrent writes, but is not a lock."""
        if self._current() != old_state:
            raise FileExistsError(
                f"{self.spec.name} was written by another job meanwhile"
            )
        self._root.put_text(f"{self._folder}/current.json", json.dumps(vars(new_state)))
        self._changed(self)


class Warehouse:
    """A collection of tables under one root directory, laid out as `<root>/<layer>/<table>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = SharedFolder(spark, root)
        self.root = self._root.location

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, scratch_folder(spark))

    def table(self, spec: TableSpec) -> Table:
        """Return a table handle. A table with a declared schema reads as empty until its first write."""
        return Table(self.spark, self._root, spec, self.table_changed)

    def table_changed(self, table: Table) -> None:
        """Hook called after every table commit. Subclasses can override it to propagate the change."""

    def read(self, name: str) -> DataFrame:
        """Read an existing table by its qualified name, 'layer.table'."""
        return self.table(TableSpec(name)).read()

    def create_layer(self, layer: str) -> None:
        """Create an empty namespace if it does not exist."""
        self._root.make_folder(layer)

    def table_names(self) -> list[str]:
        """List the names of all existing tables."""
        return [
            ".".join(path.split("/")[-3:-1])
            for path in self._root.matches("*/*/current.json")
        ]


def stored_partition() -> Column:
    """Return an expression that extracts a row's source partition name from `stored_in`."""
    return F.substring_index(F.substring_index("stored_in", "/", 2), "=", -1).alias(
        "partition"
    )


def collect_stored_partitions(located: DataFrame) -> set[str]:
    """Collect the distinct source partitions of a DataFrame that has a `stored_in` column."""
    return {name for (name,) in located.select(stored_partition()).distinct().collect()}


def _parse_partition_name(folder: str) -> str:
    return folder.rpartition("=")[2]


def _day_partition_name(timestamp: datetime) -> str:
    return timestamp.astimezone(timezone.utc).date().isoformat()
