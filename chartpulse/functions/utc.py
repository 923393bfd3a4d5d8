"""UTC timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    format_string,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z\z"
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform floor division using only integer arithmetic."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def truncate_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros`, such as `MINUTE` or `HOUR`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, interval_micros))


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(unix_micros(timestamp), HOUR)


def from_epoch_hour(hour: Column) -> Column:
    return timestamp_micros(hour * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def time_of_day(timestamp: Column | str) -> Column:
    """Return the microseconds since UTC midnight."""
    return pmod(unix_micros(timestamp), DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def format_hour(timestamp: Column | str) -> Column:
    """Format the UTC hour as a path-safe string, such as 2025-03-30T08."""
    hour = lpad(floor_div(time_of_day(timestamp), HOUR).cast("string"), 2, "0")
    return concat_ws("T", utc_date(timestamp).cast("string"), hour)


def format_timestamp(timestamp: Column | str) -> Column:
    """Text like 2025-03-30T08:05:09.000120Z."""
    micros = time_of_day(timestamp)
    return format_string(
        "%s:%02d:%02d.%06dZ",
        format_hour(timestamp),
        floor_div(micros % HOUR, MINUTE),
        floor_div(micros % MINUTE, SECOND),
        micros % SECOND,
    )


def parse_timestamp(text: Column) -> Column:
    """Parse the `format_timestamp` format, fractional seconds optional; return null otherwise."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
