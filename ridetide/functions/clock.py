"""UTC timestamp arithmetic and event time parsing.

All arithmetic uses epoch microseconds, so results never depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName, as_column, floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ISO_DATE_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{micros(duration)} microseconds"


def add_interval(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, independent of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed microseconds as a double. Sums don't overflow, and are order-independent below 285 years."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6


def floor_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned tumbling window of length ``duration``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(duration)))
    )


def window_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window. Adjacent windows have consecutive indices."""
    return floor_div(F.unix_micros(timestamp), micros(duration))


def window_start_from_index(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the tumbling window with the given ``window_index``."""
    return F.timestamp_micros(as_column(index).cast("long") * micros(duration))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(window_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_weekday(timestamp: ColumnOrName) -> Column:
    """Return the UTC weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def parse_event_time(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse an ISO 8601 timestamp string, assuming UTC if it has no offset.

    The format is validated first because a plain cast also accepts bare numbers as years. Malformed input
    returns null, or fails the job when ``strict`` is set.
    """
    text = as_column(text)
    text_with_offset = F.when(
        text.rlike(_ISO_DATE_TIME + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_ISO_DATE_TIME + _ISO_OFFSET + r"\z"), text)
    timestamp = text_with_offset.try_cast("timestamp")
    if not strict:
        return timestamp
    parse_error = F.raise_error(F.concat(F.lit("Unreadable event_time: "), text))
    return F.when(text.isNotNull(), F.coalesce(timestamp, parse_error))
