"""Epoch-aligned buckets, UTC dates and time ranges, all computed with epoch arithmetic."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_SECOND = r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds in epoch microseconds."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError("a time range cannot end before it starts")

    @classmethod
    def of(cls, start: datetime | str, end: datetime | str) -> "TimeRange":
        """Create a range from two datetimes or ISO 8601 strings. Naive values are treated as UTC."""
        return cls(epoch_micros(start), epoch_micros(end))

    def contains(self, timestamp: Column) -> Column:
        """Check whether `timestamp` is in range. Compares the column directly to allow Parquet predicate pushdown."""
        return timestamp.between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def overlaps_date(self, date: str) -> bool:
        """Check whether the range overlaps a UTC date, e.g. '2024-03-04'."""
        return self.start - DAY * MICROS_PER_SECOND < epoch_micros(date) <= self.end


def epoch_micros(timestamp: datetime | str) -> int:
    """Convert a datetime or ISO 8601 string to epoch microseconds. Naive values are treated as UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    tz_aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    return (tz_aware - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round `value` toward negative infinity to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def bucket_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the start of the half-open, epoch-aligned bucket containing `timestamp`."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(timestamp), seconds))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to `timestamp`, independent of daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return F.date_from_unix_date(epoch_day(timestamp))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(DAY)) / HOUR).cast("int")


def format_utc(timestamp: Column | str) -> Column:
    """Format `timestamp` in UTC, truncated to seconds, e.g. '2024-03-04 09:05:00'."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso(timestamp: Column | str) -> Column:
    """Format `timestamp` as ISO 8601 in UTC, truncated to seconds, e.g. '2024-03-04T09:05:00Z'."""
    return F.concat(
        F.replace(format_utc(timestamp), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def parse_utc_second(text: Column) -> Column:
    """Parse a timestamp formatted exactly like '2024-03-04T09:05:00Z'; return null for any other input."""
    return F.when(text.rlike(rf"^{_ISO_SECOND}Z\z"), text.try_cast("timestamp"))


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with up to six fractional digits and 'Z' or an offset; otherwise return null."""
    pattern = rf"^{_ISO_SECOND}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:[0-5]\d)\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))
