"""Helpers for epoch milliseconds, UTC TIMESTAMP_NTZ values and dates. None depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    when,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

LAST_MS_OF_9999 = 253_402_300_799_999

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_timestamp_literal(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to TIMESTAMP_NTZ. Plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_valid_epoch_millis(millis: str) -> Column:
    """Return true if a device timestamp falls within the years 1970 to 9999."""
    return col(millis).between(0, LAST_MS_OF_9999)


def floor_to(column: str, step: int) -> Column:
    """Round a column down to a multiple of ``step``."""
    return col(column) - pmod(column, step)


def epoch_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    return expr(f"({timestamp} - {_EPOCH}) DIV {_MICROSECOND}")


def epoch_millis(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds, rounding down."""
    micros = epoch_micros(timestamp)
    return call_function("div", micros - pmod(micros, 1000), lit(1000))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return expr(_EPOCH) + millis * expr("INTERVAL '0.001' SECOND")


def cut_to_millis(timestamp: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to millisecond precision."""
    return col(timestamp) - pmod(epoch_micros(timestamp), 1000) * expr(_MICROSECOND)


def event_day(millis: str, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in the given time zone, or null if the value is out of range."""
    if zone == "UTC":
        day = expr(f"date_from_unix_date(int({millis} DIV {DAY_MS}))")
    else:
        day = convert_timezone(
            lit("UTC"), lit(zone), from_epoch_millis(col(millis))
        ).cast("date")
    return when(is_valid_epoch_millis(millis), day)


def arrival_day() -> Column:
    """Return the date of a row's ``received_at``."""
    return col("received_at").cast("date")


def age_in_years(birthday: str, as_of: str) -> Column:
    """Return the age as of a date, or null before birth. In non-leap years, a 29 February birthday falls on 1 March."""

    def month_and_day(column: str) -> Column:
        return month(column) * 100 + dayofmonth(column)

    is_before_birthday = month_and_day(as_of) < month_and_day(birthday)
    return when(
        col(birthday) <= col(as_of),
        year(as_of) - year(birthday) - is_before_birthday.cast("int"),
    )
