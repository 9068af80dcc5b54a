"""Unit conversions. The marts and the canonical tables intentionally round minutes differently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KILOJOULES_PER_KILOCALORIE = 4.184
MILLIS_PER_MINUTE = 60_000
MICROS_PER_MINUTE = 60_000_000
_HALF_SECOND_MICROS = 500_000


def to_kilocalories(kilojoules: Column) -> Column:
    """Convert kilojoules to kilocalories without rounding."""
    return kilojoules / KILOJOULES_PER_KILOCALORIE


def to_whole_minutes(duration: Column, units_per_minute: int) -> Column:
    """Convert an integer duration to minutes, truncating toward zero."""
    return F.call_function("div", duration, F.lit(units_per_minute)).try_cast("int")


def nearest_minutes(millis: Column) -> Column:
    """Convert milliseconds to minutes, rounding half to even."""
    return F.bround(millis / MILLIS_PER_MINUTE).try_cast("int")


def minutes_of_rounded_seconds(micros: Column) -> Column:
    """Round microseconds to seconds (half away from zero), then truncate to minutes, e.g. 59.5 s becomes 1."""
    half_second = F.when(micros < 0, -_HALF_SECOND_MICROS).otherwise(
        _HALF_SECOND_MICROS
    )
    return to_whole_minutes(micros + half_second, MICROS_PER_MINUTE)
