"""Helpers for timezone-naive timestamps, independent of the session time zone and locale."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    find_in_set,
    get,
    lit,
    replace,
    split,
    trunc,
    try_make_timestamp_ntz,
    when,
)

from tallymill.functions.text import ascii_lower

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}:[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY_PATTERN}\z"
)
_LOG_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[A-Za-z]{{3,9}}(?:-[0-9]{{2}}){{3}}-[0-5][0-9]\z"
)
_POST_TIMESTAMP_PATTERN = rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{{3}} [0-9]{{2}} {_TIME_OF_DAY_PATTERN} UTC {_YEAR_PATTERN}\z"


def is_in_year(time: Column, year: int) -> Column:
    """Check whether a timestamp falls in a year, using a range to allow predicate pushdown."""
    start, end = (lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
    return (time >= start) & (time < end)


def month_start(time: Column) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(time.cast("date"), "month")


def month_key(time: Column) -> Column:
    """Format a timestamp as a month key like ``2024-03``."""
    return date_format(time.cast("date"), "yyyy-MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).try_cast("decimal(18,6)")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar months. Unlike ``months_between``, this ignores days."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def parse_iso_time(text: Column) -> Column:
    """Parse a timestamp like ``2024-03-05 16:30:00``, returning null if it is invalid."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_log_time(text: Column) -> Column:
    """Parse a timestamp like ``2024-March-05-16-30-00``, returning null if it is invalid.

    The month name is case-insensitive.
    """
    year, month_name, *day_time_fields = _fields(text, "-", 6)
    exact_case_month = _month_number(month_name, MONTH_NAMES)
    # Case folding costs more than the rest of the parse and few lines need it, so it is a fallback.
    case_folded_month = _month_number(
        ascii_lower(month_name), [name.lower() for name in MONTH_NAMES]
    )
    month = when(exact_case_month > 0, exact_case_month).otherwise(case_folded_month)
    return _try_make_timestamp(
        year, when(text.rlike(_LOG_TIMESTAMP_PATTERN), month), day_time_fields
    )


def parse_post_time(text: Column) -> Column:
    """Parse a timestamp like ``Fri Apr 26 16:27:58 UTC 2024``, returning null if it is invalid.

    The weekday is not validated against the date.
    """
    space_delimited = replace(text, lit(":"), lit(" "))
    _weekday, month_name, *day_time_fields, _zone, year = _fields(
        space_delimited, " ", 8
    )
    month = _month_number(month_name, [name[:3] for name in MONTH_NAMES])
    return _try_make_timestamp(
        year, when(text.rlike(_POST_TIMESTAMP_PATTERN), month), day_time_fields
    )


def format_log_time(time: datetime) -> str:
    """Format a datetime in the format expected by ``parse_log_time``."""
    return f"{time.year:04d}-{MONTH_NAMES[time.month - 1]}-{time:%d-%H-%M-%S}"


def _month_number(month_name: Column, month_names: Sequence[str]) -> Column:
    return find_in_set(month_name, lit(",".join(month_names)))


def _fields(text: Column, separator: str, num_fields: int) -> list[Column]:
    return [get(split(text, separator, num_fields), i) for i in range(num_fields)]


def _try_make_timestamp(
    year: Column, month: Column, day_time_fields: Sequence[Column]
) -> Column:
    """Build a timestamp from a month number and numeric string fields, or null if invalid.

    Spark's pattern-based parsers either raise on malformed input or apply the session time
    zone, which shifts timestamps that fall in a daylight saving time gap.
    """
    int_fields = (field.try_cast("int") for field in day_time_fields)
    return try_make_timestamp_ntz(year.try_cast("int"), month, *int_fields)
