"""Conversions between event times, epoch seconds and dates.

Nothing here depends on ``spark.sql.session.timeZone``: strings are parsed and formatted through
``TIMESTAMP_NTZ``, and calendar arithmetic uses integer seconds.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    expr,
    extract,
    floor,
    lit,
    make_dt_interval,
    octet_length,
    pmod,
    unix_seconds,
    unix_timestamp,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Valid event time range in epoch seconds: years 0001 to 9999.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The Unix epoch is a Thursday, three days after the start of the week.
_EPOCH_WEEKDAY_SECONDS = 3 * DAY


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_epoch_seconds(text: Column | str, timezone: str = "UTC") -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` local time in ``timezone`` to epoch seconds; null if malformed.

    A time in a DST gap is shifted forward by the length of the gap; an ambiguous time resolves to
    the earlier instant.
    """
    text = _to_column(text)
    local_ts = when(_matches_time_format(text), text.try_cast("timestamp_ntz"))
    return unix_timestamp(_convert_timezone(local_ts, timezone, "UTC"))


def timestamp_to_epoch_seconds(timestamp: Column | str) -> Column:
    """Floor a timestamp to epoch seconds, treating a timestamp without a time zone as UTC."""
    timestamp = _to_column(timestamp)
    # Spark truncates fractional seconds toward zero, which would round pre-1970 timestamps up.
    fraction = make_dt_interval(secs=extract(lit("second"), timestamp) % 1)
    seconds = unix_timestamp(timestamp)
    return when(seconds > 0, seconds).otherwise(unix_timestamp(timestamp - fraction))


def to_epoch_seconds(
    time_col: Column | str, data_type: DataType, timezone: str = "UTC"
) -> Column:
    """Convert a string, ``TIMESTAMP``, ``TIMESTAMP_NTZ`` or integer column to epoch seconds."""
    time_col = _to_column(time_col)
    if isinstance(data_type, StringType):
        return parse_epoch_seconds(time_col, timezone)
    if isinstance(data_type, TimestampNTZType):
        return timestamp_to_epoch_seconds(_convert_timezone(time_col, timezone, "UTC"))
    if isinstance(data_type, TimestampType):
        return unix_seconds(time_col)
    if isinstance(data_type, IntegralType):
        return time_col.cast("long")
    raise TypeError(
        f"cannot read event times from a column of type {data_type.simpleString()}"
    )


def to_local_timestamp(seconds: Column | str, timezone: str = "UTC") -> Column:
    """Convert epoch seconds to a local ``TIMESTAMP_NTZ`` in ``timezone``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return _convert_timezone(
        epoch + _to_column(seconds) * expr("INTERVAL 1 SECOND"), "UTC", timezone
    )


def format_epoch_seconds(seconds: Column | str) -> Column:
    """Format epoch seconds as a ``yyyy-MM-dd HH:mm:ss`` string in UTC."""
    return to_local_timestamp(seconds).cast("string")


def floor_to_multiple(seconds: Column | str, width: Column | int) -> Column:
    """Round ``seconds`` down to a multiple of ``width``."""
    seconds = _to_column(seconds)
    return seconds - pmod(seconds, lit(width))


def to_epoch_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to days since the epoch, in UTC."""
    return floor(_to_column(seconds) / DAY).cast("int")


def to_utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(to_epoch_day(seconds))


def to_utc_week_start(seconds: Column | str) -> Column:
    """Convert epoch seconds to the start date (Monday) of the UTC week."""
    shifted = _to_column(seconds) + _EPOCH_WEEKDAY_SECONDS
    return to_utc_date(floor_to_multiple(shifted, WEEK) - _EPOCH_WEEKDAY_SECONDS)


def date_to_epoch_seconds(date: dt.date) -> int:
    """Convert a date to epoch seconds at midnight UTC."""
    return (date - dt.date(1970, 1, 1)).days * DAY


def _matches_time_format(text: Column) -> Column:
    """Reject variants that Spark's cast accepts, such as fractional seconds, time zones, whitespace and year 0.

    Given correct separators and a digit at both ends, the cast itself requires digits everywhere
    else. These byte comparisons cost a quarter as much as a regex match.
    """
    raw_bytes = text.cast("binary")
    length = len(_TIME_FORMAT)
    is_valid = (
        (octet_length(text) == length)
        & (text >= "0001")
        & raw_bytes.substr(length, 1).between(b"0", b"9")
    )
    for position, character in enumerate(_TIME_FORMAT, start=1):
        if not character.isalpha():
            is_valid &= raw_bytes.substr(position, 1) == character.encode()
    return is_valid


def _convert_timezone(timestamp_ntz: Column, source_tz: str, target_tz: str) -> Column:
    if source_tz == target_tz:
        return timestamp_ntz
    return convert_timezone(lit(source_tz), lit(target_tz), timestamp_ntz)
