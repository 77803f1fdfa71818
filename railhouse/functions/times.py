"""Validation, parsing and arithmetic for the feed's dates and timestamps.

A regex validates the format and a cast validates the value. Unlike parsing with a format string,
this never raises and is independent of the session's time zone and parser policy.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's formats: 2024-04-02 and 2024-04-02T05:07:00.000Z. Year 0 is invalid.
YEAR = r"(?!0000)\d{4}"
DAY = rf"{YEAR}-\d\d-\d\d"
CLOCK = r"\d\d:\d\d:\d\d"
FRACTION = r"\.\d{1,3}"
# UTC offset as +hh or +hhmm, up to 18 hours.
OFFSET = r"[+-](?:(?:0\d|1[0-7])(?:[0-5]\d)?|18(?:00)?)"
# The same formats as JSON writer options.
FEED_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}

_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``. None means unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def before(cls, day: date) -> DateRange:
        return cls(last=day - timedelta(1))

    def since(self, day: date | None) -> DateRange:
        """Return this range restricted to dates on or after ``day``."""
        return DateRange(max(filter(None, (self.first, day)), default=None), self.last)

    def holds_day(self, day: Column) -> Column:
        meets_lower_bound = day >= self.first if self.first else F.lit(True)
        return (
            meets_lower_bound & (day <= self.last) if self.last else meets_lower_bound
        )

    def holds_time(self, time_column: str) -> Column:
        """Build a range predicate directly on the timestamp column, so Parquet can skip row groups."""
        in_range = F.lit(True)
        if self.first:
            in_range &= F.col(time_column) >= time_literal(
                datetime.combine(self.first, datetime.min.time())
            )
        if self.last:
            in_range &= F.col(time_column) <= time_literal(
                datetime.combine(self.last, datetime.max.time())
            )
        return in_range


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for any other input."""
    return _cast_if_matches(text, DAY, "date")


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp with fractional seconds and ``Z``, returning null for any other input."""
    return _cast_if_matches(text, f"{DAY}T{CLOCK}{FRACTION}Z", "timestamp_ntz")


def is_malformed_date(text: Column) -> Column:
    """Return whether the text is non-null but not a valid date. Never null."""
    return text.isNotNull() & parse_date(text).isNull()


def is_malformed_time(text: Column) -> Column:
    """Return whether the text is non-null but not a valid timestamp.

    UTC offsets pass this check, although :func:`parse_time` returns null for them.
    """
    pattern = f"{DAY}T{CLOCK}{FRACTION}(?:Z|{OFFSET})"
    return text.isNotNull() & _cast_if_matches(text, pattern, "timestamp_ntz").isNull()


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive values are treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((timestamp - time_literal(_EPOCH)).cast("decimal(24,6)") * 10**6).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return time_literal(_EPOCH) + micros * F.expr("INTERVAL 1 MICROSECOND")


def minutes(amount: int) -> Column:
    """Return an interval of ``amount`` minutes for timestamp arithmetic or duration comparisons."""
    return F.make_dt_interval(mins=F.lit(amount))


def to_utc_date(time_column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.col(time_column).cast("date")


def floor_to_interval(time_column: str, interval_minutes: int) -> Column:
    """Round a timestamp down to the start of its interval, aligned to midnight UTC."""
    midnight = to_utc_date(time_column).cast("timestamp_ntz")
    interval_index = F.floor(
        (F.col(time_column) - midnight).cast("bigint") / (60 * interval_minutes)
    )
    return midnight + minutes(interval_minutes) * interval_index


def whole_seconds(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns, truncated toward zero."""
    return (F.col(end) - F.col(start)).cast("bigint")


def exact_seconds(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns as a decimal, so sums are exact."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")
