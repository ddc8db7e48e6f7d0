"""Arithmetic and parsing for UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `timestamp_diff` and `unix_timestamp` convert these values through the session time
zone, which shifts them around DST transitions. These helpers are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    expr,
    floor,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    right,
    unix_micros,
    weekday,
    when,
)

_EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. Dates map to midnight; timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = (value - value.utcoffset()).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        timestamp
    )


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds as a microsecond-precision decimal, so sums do not depend on row order."""
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return exact_seconds_between(start, end).cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional minutes."""
    return seconds_between(start, end) / 60


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return floor(exact_seconds_between(timestamp_ntz_literal(_EPOCH), time)).cast(
        "bigint"
    )


def descending_time_key(time: Column) -> Column:
    """Return a descending sort key for `time`, so one `min` can pick the latest row and break ties by name."""
    return exact_seconds_between(time, timestamp_ntz_literal(_EPOCH))


def seconds_after_midnight(day: Column, seconds: Column | int) -> Column:
    """Return the timestamp `seconds` after midnight on the date `day`."""
    return day.cast("timestamp_ntz") + expr("INTERVAL 1 SECOND") * seconds


def floor_to_hours(time: Column, hours: int = 1) -> Column:
    """Truncate `time` to the start of its window of `hours` hours, with windows aligned to midnight."""
    hour = F.hour(time)
    return seconds_after_midnight(time.cast("date"), (hour - hour % hours) * 3600)


def week_start(time: Column) -> Column:
    """Return the Monday on or before the date of `time`."""
    day = time.cast("date")
    return date_sub(day, weekday(day))


def parse_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format; return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse `YYYY-MM-DD hh:mm:ss` with up to six fractional digits; return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_offset_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in `+hh:mm` or `-hh:mm` and convert it to UTC; return null if invalid."""
    local_ts = left(text, length(text) - 6).try_cast("timestamp_ntz")
    offset = right(text, lit(6)).try_cast("interval hour to minute")
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        local_ts - offset,
    )


def parse_logged_time(text: Column) -> Column:
    """Parse a log timestamp and convert it to UTC; return null if invalid.

    Accepts a `T` or space separator and an optional offset or `Z`. Timestamps with neither are treated as UTC.
    """
    with_offset = when(text.rlike(rf"{_OFFSET_PATTERN}\z"), text).otherwise(
        regexp_replace(text, r"(\d)Z?\z", "$1+00:00")
    )
    return parse_offset_timestamp(replace(with_offset, lit(" "), lit("T")))
