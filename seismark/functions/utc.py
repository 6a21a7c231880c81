"""Date and time arithmetic in UTC.

Spark's built-in ``to_date``, ``date_trunc`` and ``date_format`` depend on the session time zone.
These helpers use epoch offsets instead, so a job produces the same dates in any session.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_set,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp; null on overflow."""
    return timestamp_micros(try_multiply(millis, lit(1000)))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period holding a timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, such as the UTC day or hour."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY))


def collect_utc_dates(timestamp: Column | str) -> Column:
    """Aggregate the distinct UTC dates as ISO strings. The date range bounds the result size."""
    return collect_set(utc_date(timestamp).cast("string"))


def midnight(day: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def format_iso_offset(timestamp: Column | str) -> Column:
    """Format as ISO-8601 with a ``+00:00`` offset and six fractional digits, omitted if zero."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros != 0, concat(lit("."), lpad(micros, 6, "0"))).otherwise("")
    return concat(_format_utc_datetime(timestamp), fraction, lit("+00:00"))


def format_iso_zulu(timestamp: Column | str) -> Column:
    """Format as ISO-8601 in whole seconds with a ``Z``, as event services expect time bounds."""
    return concat(_format_utc_datetime(timestamp), lit("Z"))


def interval_file_name(start: Column | str, end: Column | str) -> Column:
    """Return the landing file name for an interval: ``earthquake_YYYYMMDD-YYYYMMDD.json``."""
    dates = (
        replace(utc_date(timestamp).cast("string"), lit("-"))
        for timestamp in (start, end)
    )
    return format_string("earthquake_%s-%s.json", *dates)


def _format_utc_datetime(timestamp: Column | str) -> Column:
    seconds = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    parts = (
        floor(seconds / SECONDS_PER_HOUR),
        floor(seconds % SECONDS_PER_HOUR / 60),
        seconds % 60,
    )
    time_of_day = concat_ws(":", *(lpad(part, 2, "0") for part in parts))
    return concat(utc_date(timestamp).cast("string"), lit("T"), time_of_day)
