"""Date expressions that never raise on malformed input and are independent of the session time zone."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    instr,
    substring,
    unix_seconds,
    when,
)

_DAY_SUFFIXES = [f"-{day:02}" for day in range(1, 32)]
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null if it is malformed or not a valid date."""
    # A plain cast would also accept `2024-1-5`, surrounding whitespace, a trailing time and the year 0000.
    # These comparisons reject such values and are much cheaper than a regex.
    has_year = text.between("0001-01-01", "9999-12-31") & (instr(text, "-") == 5)
    return when(
        has_year & substring(text, 8, 4).isin(_DAY_SUFFIXES), text.try_cast("date")
    )


def is_valid_iso_date(text: Column) -> Column:
    """Return true if `parse_iso_date` can parse the text; never null."""
    return parse_iso_date(text).isNotNull()


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from `start` to `end`, negative if `end` is earlier."""
    return datediff(end, start).cast("long")


@cache
def reporting_lag() -> Column:
    """Return the number of days from `onset_date` to `report_date`, or null unless both are valid dates."""
    return days_between(
        parse_iso_date(col("onset_date")), parse_iso_date(col("report_date"))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_month(date: Column) -> Column:
    """Format a date as YYYY-MM."""
    return substring(date.cast("string"), 1, 7)


def format_utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM in UTC."""
    return format_month(to_utc_date(timestamp))
