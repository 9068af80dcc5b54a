"""Table specifications and the partitioning and file layout derived from them."""

from dataclasses import dataclass
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from pulselake.functions.times import utc_day

Grain = Literal["day", "month"]
UNDATED_PREFIX = "undated-"
# Length of the ISO date prefix used as the partition name.
_PARTITION_NAME_LENGTHS = {"day": 10, "month": 7}
# Cap the bucket count, since a large load writes one file per bucket. Past the cap, buckets grow in size.
_MAX_BUCKETS = 4096
# At this Bloom filter rate, a batch of 2,000 keys reads about 2 percent of the row groups unnecessarily.
_FALSE_POSITIVE_RATE = 1e-5


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    Attributes:
        name: 'layer.table'.
        key: The key columns that `Table.merge` upserts on.
        columns: Schema DDL. Omit it to infer the schema from the first write.
        day_of: The timestamp or date column to partition by, as a UTC date. Undated rows are bucketed by key.
        key_fixes_day: Whether the key determines the date, for example when it is a hash that includes the timestamp.
        grain: Partition granularity. Use day if recent rows are rewritten, and month for sparse or append-only tables.
        bucket_rows: Target rows per key bucket; a bucket may hold up to twice as many. The default is small for
            tables without date partitions, where every change rewrites a bucket, and large otherwise.
        sought_by: The most selective key column, used to sort files. Defaults to the first key column.
        bucketed_by: For tables that need key lookups, a column that determines the bucket when non-null, co-locating
            rows that are replaced together. Older rows may stay in place when the bucket count grows.
        codec: The compression codec. Snappy is faster, but hashes and JSON take twice the space.
    """

    name: str
    key: tuple[str, ...] = ()
    columns: str | None = None
    day_of: str | None = None
    key_fixes_day: bool = False
    grain: Grain = "day"
    bucket_rows: int | None = None
    sought_by: str | None = None
    bucketed_by: str | None = None
    codec: Literal["zstd", "snappy"] = "zstd"

    @property
    def key_fixes_partition(self) -> bool:
        """Whether the key determines the partition, so existing rows can be located without a key lookup."""
        return self.key_fixes_day or self.day_of is None

    @property
    def search_key(self) -> list[str]:
        """The key columns, with the file sort column first."""
        return sorted(self.key, key=lambda name: name != self.sought_by)

    def partition(self, df: DataFrame, grain: Grain, buckets: int) -> Column:
        """Return each row's partition name, such as '2025-09-01', '2025-09' or 'undated-3'."""
        if self.day_of not in df.columns:
            return _bucket_partition_name(self.key, buckets)
        date_partition = _date_partition_name(
            self.day_of, df.schema[self.day_of].dataType == DateType(), grain
        )
        bucket_col = self.bucketed_by if self.bucketed_by in df.columns else None
        return F.coalesce(
            date_partition, _bucket_partition_name(self.key, buckets, bucket_col)
        )

    def buckets_for(self, undated_count: int) -> int:
        """Return the bucket count for a number of undated rows, as a power of two to keep rebucketing rare."""
        target_buckets = (
            undated_count // (self.bucket_rows or (100_000 if self.day_of else 500))
            if self.key
            else 1
        )
        return min(2 ** (max(target_buckets, 1).bit_length() - 1), _MAX_BUCKETS)

    def parquet_options(self) -> dict[str, str]:
        """Return writer options: the codec and, for key lookups, an adaptively sized Bloom filter per row group."""
        compression_options = {
            "compression": self.codec,
            "parquet.compression.codec.zstd.level": "1",
        }
        if self.key_fixes_partition or not self.key:
            return compression_options
        column = self.search_key[0]
        return compression_options | {
            f"parquet.bloom.filter.enabled#{column}": "true",
            f"parquet.bloom.filter.fpp#{column}": str(_FALSE_POSITIVE_RATE),
            f"parquet.bloom.filter.candidates.number#{column}": "10",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": str(2**21),
            # The key capacity of a maximum-size Bloom filter at the target false positive rate.
            "parquet.block.row.count.limit": "400000",
            # Parquet omits the filter for dictionary-encoded columns, and a key's dictionary is as large as the column.
            f"parquet.enable.dictionary#{column}": "false",
        }


@cache
def _bucket_partition_name(
    key: tuple[str, ...], buckets: int, group: str | None = None
) -> Column:
    text = F.concat_ws("", *key)
    return F.concat(
        F.lit(UNDATED_PREFIX),
        F.pmod(F.hash(F.coalesce(group, text) if group else text), F.lit(buckets)),
    )


@cache
def _date_partition_name(column: str, is_date: bool, grain: Grain) -> Column:
    day = F.col(column) if is_date else utc_day(column)
    # Clamp dates to four-digit years so that partition names sort chronologically.
    day = F.when(
        day.isNotNull(),
        F.least(
            F.greatest(day, F.expr("DATE'0001-01-01'")), F.expr("DATE'9999-12-31'")
        ),
    )
    return day.cast("string").substr(1, _PARTITION_NAME_LENGTHS[grain])
