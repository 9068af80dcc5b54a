"""High-water mark filtering for incremental loads."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import from_micros, to_micros
from pulselake.operators.lookup import lookup_join


def get_high_water_mark(stored: DataFrame, time_column: str) -> DataFrame:
    """Return one row whose `mark` is the latest stored timestamp, or 1970-01-01 if there is none."""
    return stored.agg(
        F.coalesce(F.max(time_column), F.timestamp_micros(F.lit(0))).alias("mark")
    )


@dataclass(frozen=True)
class MarkPolicy:
    """Selects the rows that are strictly newer than a table's high-water mark.

    The default, one watermark for the whole table, is the cheapest, but skips late-arriving rows,
    rescored rows and rows with a null timestamp.

    Attributes:
        per: Track one watermark per value of this column, so that one user's recent data does not
            cause other users' rows to be skipped. Nulls share a watermark.
        lookback: Move the watermark back by this much to pick up recent late-arriving and updated rows.
    """

    per: str | None = None
    lookback: timedelta = timedelta(0)

    def new_rows(self, df: DataFrame, stored: DataFrame, time_column: str) -> DataFrame:
        """Return the rows of `df` that are newer than the watermark of `stored`."""
        if self.per is None:
            return df.filter(
                F.col(time_column) > F.lit(self.shared_mark(stored, time_column))
            )
        watermarks = (
            stored.groupBy(self.per)
            .agg(F.max(time_column).alias("_mark"))
            .hint("shuffle_hash")
        )
        cutoff = F.zeroifnull(F.unix_micros("_mark")) - to_micros(self.lookback)
        return (
            lookup_join(df, watermarks, [self.per])
            .filter(F.unix_micros(time_column) > cutoff)
            .drop("_mark")
        )

    def shared_mark(self, stored: DataFrame, time_column: str) -> datetime:
        """Collect the global watermark minus the lookback, since only a literal can be pushed down to the scan."""
        watermark = (
            get_high_water_mark(stored, time_column)
            .select(F.unix_micros("mark"))
            .first()[0]
        )
        return from_micros(watermark) - self.lookback
