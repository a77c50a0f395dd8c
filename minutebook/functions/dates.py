"""Date and time helpers. Days and months use UTC regardless of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    least,
    lit,
    month,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# ISO 8601 date, time and UTC offset, each with optional separators.
_ISO_INSTANT = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str, plus_seconds: int = 0) -> Column:
    """Return the timestamp of midnight UTC on ``date``, offset by ``plus_seconds``."""
    return timestamp_seconds(
        unix_date(date).cast("bigint") * SECONDS_PER_DAY + plus_seconds
    )


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month of a timestamp, e.g. ``2024-01``."""
    return month_key(utc_date(instant))


def utc_wall_clock(instant: Column | str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def to_timestamp_ntz(df: DataFrame) -> DataFrame:
    """Convert all timestamp columns to ``timestamp_ntz`` in UTC, as spreadsheets require."""
    return df.withColumns(
        {
            name: utc_wall_clock(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset; return null for other input.

    A plain cast would also accept ``now``, ``2024`` and timestamps without a time zone.
    """
    extended = regexp_replace(text, _ISO_INSTANT, "$1-$2-$3T$4:$5:$6.$7\\0$8")
    with_seconds = replace(extended, lit(":."), lit(":00."))
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp_ltz"))


def month_key(date: Column | str) -> Column:
    """Format a date as a month key that sorts chronologically, e.g. ``2024-01``."""
    return date_format(date, "yyyy-MM")


def month_label(date: Column | str) -> Column:
    """Format a date as month and year, e.g. ``January 2024``."""
    return date_format(date, "MMMM yyyy")


def format_long_date(date: Column | str) -> Column:
    """Format a date in long form, e.g. ``February 05, 2024``."""
    return date_format(date, "MMMM dd, yyyy")


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, for calendar month arithmetic."""
    return year(date) * 12 + month(date) - 1


def day_in_month(date: Column, day_of_month: Column) -> Column:
    """Return the given day in the month containing ``date``, clamped to the month's last day."""
    last_day = dayofmonth(F.last_day(date))
    return date_add(trunc(date, "month"), least(day_of_month, last_day) - 1)
