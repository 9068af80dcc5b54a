"""Timestamp, UTC date and duration helpers. All results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime (the inverse of `unix_micros`)."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def utc_now() -> datetime:
    """Return the current UTC time, the default run time for jobs."""
    return datetime.now(timezone.utc)


def previous_utc_day(run_time: datetime) -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of the UTC day before `run_time`."""
    today = EPOCH + (run_time - EPOCH) // DAY * DAY
    return today - DAY, today


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, or a date as midnight UTC. Return null for anything else.

    The format is validated first because Spark's cast also accepts '2025' or a timestamp without an offset.
    """
    normalized = (
        F.when(
            text.rlike(
                rf"^{_DATE_PATTERN}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(rf"^{_DATE_PATTERN}T\d{{2}}:\d{{2}}{_UTC_OFFSET_PATTERN}\z"),
            F.regexp_replace(text, r"T.{5}", "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")


def instant_text(instant: Column | str) -> Column:
    """The UTC spelling that mart keys hash, such as '2025-09-01 07:00:00.12+00'."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.concat(utc_ntz.cast("string"), F.lit("+00"))


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / width.total_seconds())


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Add exactly `duration` to a timestamp. Interval arithmetic would depend on DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def in_window(
    instant: Column, since: datetime | None, until: datetime | None
) -> Column:
    """Check whether a timestamp is in [`since`, `until`). A None bound is unbounded; null timestamps return false."""
    condition = instant.isNotNull()
    if since is not None:
        condition &= instant >= F.lit(since)
    if until is not None:
        condition &= instant < F.lit(until)
    return condition
