"""Time arithmetic in UTC. Nothing here depends on the session's time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import ColumnOrName, any_of, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# An ISO date with optional time, seconds, fractional seconds and UTC offset.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"

MAX_PUSHDOWN_RANGES = 32


def as_utc(value: date | datetime) -> datetime:
    """Convert to an aware UTC datetime. Dates become midnight; naive datetimes are assumed UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark watermarks and windows."""
    return f"{duration // MILLISECOND} milliseconds"


def timestamp_literal(value: date | datetime) -> Column:
    """Convert a date or datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(micros(as_utc(value) - EPOCH)))


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> "Period":
        """Create a period covering the UTC dates ``first_day`` through ``last_day``, inclusive."""
        return cls(as_utc(first_day), as_utc(last_day) + DAY)

    def contains(self, timestamp: ColumnOrName) -> Column:
        timestamp = as_column(timestamp)
        return (timestamp >= timestamp_literal(self.start)) & (
            timestamp < timestamp_literal(self.end)
        )

    def steps(self, interval: timedelta) -> Column:
        """Return an array of timestamps in the period, spaced ``interval`` apart from its start."""
        first = micros(self.start - EPOCH)
        last = micros(self.end - EPOCH) - 1
        starts = F.sequence(
            F.lit(first).cast("long"), F.lit(last), F.lit(micros(interval))
        )
        return F.transform(starts, lambda start: F.timestamp_micros(start))


def bucket_number(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, counted from the epoch; negative before the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width = F.lit(micros(interval))
    return F.call_function("div", epoch_micros - F.pmod(epoch_micros, width), width)


def bucket_start(bucket_index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start timestamp of a bucket. Inverse of ``bucket_number``."""
    return F.timestamp_micros(as_column(bucket_index).cast("long") * micros(interval))


def micros_into_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    return F.pmod(F.unix_micros(timestamp), F.lit(micros(interval)))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round the timestamp down to the start of its bucket."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - micros_into_bucket(timestamp, interval)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return bucket_start(F.unix_date(day), DAY)


def block_of_day(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the timestamp's zero-based bucket index within its UTC day."""
    return F.floor(micros_into_bucket(timestamp, DAY) / micros(interval)).cast("int")


def shift_time(timestamp: ColumnOrName, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / micros(unit)


def follows_within(
    start: ColumnOrName, end: ColumnOrName, max_gap: timedelta
) -> Column:
    """Return true where ``end`` is at most ``max_gap`` after ``start``."""
    return micros_between(start, end) <= micros(max_gap)


def build_date_filter(df: DataFrame, time_col: str = "event_time") -> Column:
    """Build a predicate restricting another table's ``time_col`` to the UTC dates in ``df``.

    Distinct dates are collected eagerly; their count is bounded by the calendar. Consecutive dates
    are merged into timestamp ranges so that Parquet predicate pushdown can skip row groups.
    """
    days = {
        day for (day,) in df.select(bucket_number(time_col, DAY)).distinct().collect()
    } - {None}
    starts = sorted(day for day in days if day - 1 not in days)
    ends = sorted(day + 1 for day in days if day + 1 not in days)
    if len(starts) > MAX_PUSHDOWN_RANGES:
        return bucket_number(time_col, DAY).isin(sorted(days))
    return any_of(
        (F.col(time_col) >= bucket_start(F.lit(start), DAY))
        & (F.col(time_col) < bucket_start(F.lit(end), DAY))
        for start, end in zip(starts, ends)
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, defaulting to UTC if it has no time zone; null for invalid input.

    The format is validated first because Spark's cast alone interprets ``2026`` as a year and
    ``10:00:00`` as a time on the date the job runs.
    """
    text = as_column(text)
    prefix_length = len("YYYY-MM-DDTHH:MM")
    suffix = F.substr(text, F.lit(prefix_length + 1))
    has_zone = text.endswith("Z") | suffix.contains("+") | suffix.contains("-")
    seconds = F.when(suffix.startswith(":"), "").otherwise(":00")
    zone = F.when(has_zone, "").otherwise("Z")
    datetime_text = F.concat(F.substring(text, 1, prefix_length), seconds, suffix, zone)
    is_date = F.length(text) == len("YYYY-MM-DD")
    normalized_text = F.when(is_date, F.concat(text, F.lit("T00:00:00Z"))).otherwise(
        datetime_text
    )
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN), normalized_text.try_cast("timestamp")
    )
