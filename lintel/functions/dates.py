"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.basics import ColumnOrName, column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_utc(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null for invalid input."""
    return F.when(
        column(text).rlike(_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the timestamp's UTC month as 'yyyy-MM'."""
    return F.substring_index(utc_day(instant).cast("string"), "-", 2)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full 24-hour periods elapsed, unlike `datediff`, which counts date boundaries."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY).cast(
        "int"
    )
