"""Expressions for timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``timestampdiff`` and ``unix_millis`` depend on the session time zone and return
incorrect results around daylight saving transitions. These expressions use interval arithmetic
instead, so results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service's timestamp format. Group 1 is the wall-clock time, group 2 the optional UTC offset.
TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,7})?)"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

MILLIS_PER_HOUR = 3_600_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse a timestamp string as wall-clock time, truncated to microseconds. Null if invalid."""
    return F.regexp_extract(text, TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_utc_offset_minutes(text: Column | str) -> Column:
    """Parse a timestamp string's UTC offset in minutes: 0 for ``Z``, null if absent."""
    offset = F.replace(
        F.regexp_extract(text, TIME_PATTERN, 2), F.lit("Z"), F.lit("+00:00")
    )
    minutes = offset.substr(2, 2).cast("int") * 60 + offset.substr(5, 2).cast("int")
    return F.when(offset.startswith("+"), minutes).when(
        offset.startswith("-"), -minutes
    )


def to_local_timestamp(timezone: str, text: Column | str) -> Column:
    """Convert a timestamp string to ``timezone``. Values without an offset are treated as local."""
    timestamp = parse_timestamp_ntz(text)
    offset = parse_utc_offset_minutes(text)
    utc = timestamp - F.make_dt_interval(mins=offset)
    return F.coalesce(F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc), timestamp)


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast(
        "bigint"
    )


def epoch_millis(timestamp: Column) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return F.floor((timestamp - F.expr(_EPOCH)).cast("decimal(19,6)") * 1000).cast(
        "bigint"
    )


def from_epoch_hours(hours: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.make_dt_interval(hours=hours.cast("int"))


def elapsed_millis(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncating each to milliseconds first."""
    return epoch_millis(end) - epoch_millis(start)


def day_of(column: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the week start date (Monday) of a timestamp or date column."""
    return F.trunc(day_of(column), "week")
