"""Period keys: ``2020`` is a full year; ``2024-1`` and ``2024-2`` are half-yearly releases."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lpad, substring, when

_PERIOD_KEY_PATTERN = "[0-9]{4}(?:-[12])?"


def validate_period_key(key: str) -> str:
    """Return the period key unchanged, or raise ``ValueError`` if it is malformed."""
    if not re.fullmatch(_PERIOD_KEY_PATTERN, key):
        raise ValueError(f"A period is written yyyy, yyyy-1 or yyyy-2, not {key!r}")
    return key


def is_period_key(key: Column) -> Column:
    """Check whether the entire string is a period key. Whitespace is not trimmed."""
    return key.rlike(rf"\A{_PERIOD_KEY_PATTERN}\z")


def is_release_key(key: Column) -> Column:
    """Check whether the string is the key of a half-yearly release."""
    return is_period_key(key) & key.contains("-")


def period_year(key: Column) -> Column:
    """Extract the year from a period key, or return null if the key is malformed."""
    return when(is_period_key(key), substring(key, 1, 4).try_cast("int"))


def period_half(key: Column) -> Column:
    """Extract the half (1 or 2) from a release key; null for a full year or a malformed key."""
    return when(is_release_key(key), substring(key, 6, 1).try_cast("int"))


def release_period(time: Column) -> Column:
    """Return the key of the release in effect at the given time.

    Releases are published in April and October and take effect the following month.
    """
    month = F.month(time)
    year = F.year(time) - (month <= 4).cast("int")
    half = when(month.between(5, 10), "-1").otherwise("-2")
    return concat(lpad(year.cast("string"), 4, "0"), half)
