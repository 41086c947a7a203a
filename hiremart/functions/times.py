"""UTC date and timestamp expressions, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from hiremart.functions.columns import ColumnOrName, as_column

# ISO 8601 extended and basic formats. Groups 1-3 capture the date, 4-7 the time and 8 the offset.
_ISO_DATE = r"(\d{4})-?(\d{2})-?(\d{2})"
_ISO_TIME = r"[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
_ISO_OFFSET = r"(Z|[+-]\d{2}(?::?\d{2})?)"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-duration period containing the timestamp, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div",
        micros - pmod(micros, lit(to_microseconds(duration))),
        lit(to_microseconds(duration)),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` in UTC to a timestamp. A date is treated as midnight UTC."""
    return timestamp_seconds(
        (as_column(timestamp_ntz).cast("timestamp_ntz") - _epoch()).cast(
            "decimal(20,6)"
        )
    )


def as_instant(value: ColumnOrName, data_type: DataType) -> Column:
    """Convert a date or `timestamp_ntz` to a timestamp, assuming UTC. Timestamps are returned unchanged."""
    return (
        as_column(value)
        if isinstance(data_type, TimestampType)
        else from_utc_ntz(value)
    )


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def add_calendar_units(timestamp: ColumnOrName, datepart: str, count: int) -> Column:
    """Add hours, days, months or another calendar unit to a timestamp in UTC."""
    return from_utc_ntz(timestamp_add(datepart, lit(count), to_utc_ntz(timestamp)))


def format_instant(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with the offset '+00:00'."""
    return concat(
        replace(to_utc_ntz(timestamp).cast("string"), lit(" "), lit("T")), lit("+00:00")
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset or 'Z'; return null for any other input."""
    pattern = rf"\A{_ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}\z"
    return _normalize_iso_timestamp(text, pattern, "$1-$2-$3 $4:$5:$6.$7$8").try_cast(
        "timestamp_ltz"
    )


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp as `timestamp_ntz`, ignoring any offset; return null for any other input.

    A date without a time is parsed as midnight, but must contain dashes to distinguish it from a number.
    """
    pattern = rf"\A(?!\d+\z){_ISO_DATE}(?:{_ISO_TIME}{_ISO_OFFSET}?)?\z"
    return _normalize_iso_timestamp(text, pattern, "$1-$2-$3 $4:$5:$6.$7").try_cast(
        "timestamp_ntz"
    )


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _normalize_iso_timestamp(
    text: ColumnOrName, pattern: str, replacement: str
) -> Column:
    """Rewrite matching text in the format that Spark can cast, filling missing time fields with '00'."""
    reformatted = regexp_replace(text, pattern, replacement)
    return when(
        as_column(text).rlike(pattern),
        regexp_replace(reformatted, "(?<=[ :])(?=[:.])", "00"),
    )
