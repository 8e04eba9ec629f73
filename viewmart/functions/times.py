"""Column expressions for wall-clock timestamps.

Events carry the visitor's local time without a time zone. It is stored as ``TIMESTAMP_NTZ`` and
never converted to an instant, so neither the session time zone nor daylight saving time can
shift a view to another hour.
"""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, hour, month, when, year

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}\z"
_EPOCH_SECONDS_PATTERN = r"\A\d{1,10}\z"
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_local_time(text: Column) -> Column:
    """Parse a ``yyyy-M-d H:mm:ss`` string as a timestamp, returning null for anything else.

    The cast rejects invalid dates, but on its own would accept a bare date, a ``T`` or padding.
    """
    return when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse up to ten digits as epoch seconds, returning null for milliseconds or other text."""
    return when(text.rlike(_EPOCH_SECONDS_PATTERN), text.try_cast("bigint"))


def to_wall_clock_seconds(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to seconds since 1970-01-01 00:00:00 wall-clock time."""
    return (timestamp - expr(_EPOCH_NTZ_SQL)).cast("bigint")


def from_wall_clock_seconds(seconds: Column) -> Column:
    """Invert ``to_wall_clock_seconds``. Unix epoch seconds yield the wall-clock time in UTC."""
    return expr(_EPOCH_NTZ_SQL) + seconds.cast("interval second")


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract year, month, day and hour, keyed by their column names in the date dimension."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
        "hour": hour(timestamp),
    }
