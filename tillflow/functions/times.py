"""Instants, days and weeks. Nothing here depends on the session's time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.columns import ColumnOrName, as_column

# The zone whose calendar days the business reports on.
BUSINESS_ZONE = "America/Sao_Paulo"

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# JSON options that spell an instant as producers do: UTC, six decimals, no zone.
WIRE_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_time(text: ColumnOrName) -> Column:
    """Read an ISO-8601 date and time, as UTC unless it has an offset. Anything else is null.

    The shape is checked first, because a bare cast would also take a lone year or a time of day.
    """
    text = as_column(text)
    zoned = F.when(text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return zoned.when(
        text.rlike(rf"{_DATETIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text
    ).try_cast("timestamp")


def to_micros(length: timedelta) -> int:
    """A length of time in microseconds."""
    return length // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """The instant at which a UTC day begins."""
    return datetime.combine(day, time.min, UTC)


def validate_date_range(first: date, last: date) -> None:
    """Refuse a period that ends before it begins."""
    if last < first:
        raise ValueError(f"the period from {first} to {last} ends before it begins")


def get_date_range(first: date, last: date) -> list[date]:
    """Every date from `first` to `last`, both included."""
    validate_date_range(first, last)
    return [first + offset * DAY for offset in range((last - first).days + 1)]


def shift_timestamp(instant: ColumnOrName, by: timedelta) -> Column:
    """The instant moved by an exact length of time, whatever daylight saving does meanwhile."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(by))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds from one instant to another."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(instant: ColumnOrName, length: timedelta) -> Column:
    """Start of the period that holds the instant, when periods of `length` are counted from the epoch."""
    since_epoch = F.unix_micros(instant)
    return F.timestamp_micros(
        since_epoch - F.pmod(since_epoch, F.lit(to_micros(length)))
    )


def utc_date(instant: ColumnOrName) -> Column:
    """The instant's date in UTC."""
    seconds = F.unix_seconds(period_start(instant, DAY))
    return F.date_from_unix_date((seconds / DAY.total_seconds()).cast("int"))


def utc_hour(instant: ColumnOrName) -> Column:
    """The instant's hour of the day in UTC, from 0 to 23."""
    return (
        F.pmod(F.unix_micros(instant), F.lit(to_micros(DAY))) / to_micros(HOUR)
    ).cast("int")


def local_date(instant: ColumnOrName, zone: str) -> Column:
    """The instant's date in a named time zone."""
    return utc_date(F.from_utc_timestamp(instant, zone))


def utc_week(instant: ColumnOrName) -> Column:
    """The Monday of the instant's UTC week."""
    return F.trunc(utc_date(instant), "week")
