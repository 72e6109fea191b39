"""Numeric validation, parsing and rounding."""

import math
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    replace,
    rint,
    stddev_pop,
    try_divide,
    when,
)

_BIGINT_LIMIT = float(2**63)


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and +/-infinity with null."""
    return when(is_finite(value), value)


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive, using a range for Parquet predicate pushdown."""
    return (value > 0) & (value < math.inf)


def all_non_negative(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null, finite and non-negative."""
    conditions = ((col(name) >= 0) & (col(name) < math.inf) for name in columns)
    return reduce(operator.and_, conditions, lit(True))


def parse_grouped_integer(text: Column) -> Column:
    """Parse an integer like ``1,234,567``, returning null if it is invalid.

    At most 15 digits are accepted, so the result is exactly representable as a double.
    """
    digits = replace(text, lit(","), lit(""))
    return when(digits.rlike(r"\A[+-]?[0-9]{1,15}\z"), digits.try_cast("bigint"))


def round_two_decimals(value: Column) -> Column:
    """Round half to even at two decimal places in double arithmetic, matching NumPy and pandas."""
    return rint(value * 100) / 100


def millions_to_billions(millions: Column) -> Column:
    """Convert millions to billions, rounded to two decimal places."""
    return round_two_decimals(millions.cast("double") / 1000)


def whole_part(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it is outside the bigint range."""
    return when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.cast("bigint")
    )


def decimal_mean(
    value: Column, rounding: Callable[[Column, int], Column] = F.round
) -> Column:
    """Aggregate doubles to a mean in decimal arithmetic, rounded to two places. Ignores nulls.

    Decimal arithmetic represents a tie such as 1.005 exactly; ``F.round`` rounds it away from
    zero and ``F.bround`` rounds it to even. If any value overflows the decimal type, the mean is
    computed with doubles, which have no fractional precision to lose at that magnitude.
    """
    decimal_value = value.try_cast("decimal(32,12)")
    mean = try_divide(F.sum(decimal_value), count(decimal_value))
    all_fit_decimal = count(decimal_value) == count(value)
    return when(all_fit_decimal, rounding(mean, 2).cast("double")).otherwise(avg(value))


def stddev_upper_bound(value: Column, num_stddevs: float) -> Column:
    """Aggregate to the mean plus ``num_stddevs`` population standard deviations."""
    return avg(value) + num_stddevs * stddev_pop(value)
