import math

import numpy as np
import pytest
from pyspark.sql.functions import bround

from tallymill.functions import numbers
from tallymill.sources.tables import create_local_table
from tests.support import evaluate_column_function

NON_FINITE_VALUES = [math.nan, math.inf, -math.inf, None]


def test_finite_returns_null_for_nan_and_infinity(spark):
    values = [1.5, -1e308, *NON_FINITE_VALUES]
    assert evaluate_column_function(spark, numbers.finite, values, "double") == [
        1.5,
        -1e308,
        *[None] * 4,
    ]


def test_is_positive_excludes_zero_nan_and_infinity(spark):
    results = evaluate_column_function(
        spark, numbers.is_positive, [0.01, 0.0, -1.0, *NON_FINITE_VALUES], "double"
    )
    assert results == [True, False, False, False, False, False, None]


def test_all_non_negative_checks_every_column(spark):
    rows = [(0, 0.0), (1, -0.1), (None, 1.0), (2, math.nan), (3, math.inf)]
    df = create_local_table(spark, rows, "a bigint, b double")
    assert df.filter(numbers.all_non_negative(["a", "b"])).collect() == [(0, 0.0)]


def test_parse_grouped_integer(spark):
    valid = {"1,234,567": 1234567, "-5": -5, "+0,1": 1, "9" * 15: 10**15 - 1}
    invalid = ["9" * 16, "1.5", "1 000", "12\n", "", ",", "—", "١٢", None]
    results = evaluate_column_function(
        spark, numbers.parse_grouped_integer, [*valid, *invalid]
    )
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_millions_to_billions_matches_numpy_rounding(spark):
    millions = list(range(5, 30_000, 10))
    results = evaluate_column_function(
        spark, numbers.millions_to_billions, millions, "bigint"
    )
    assert results == (np.array(millions) / 1000).round(2).tolist()


def test_whole_part_truncates_toward_zero_within_bigint_range(spark):
    values = [2.9, -2.9, -(2.0**63), 2.0**63, *NON_FINITE_VALUES]
    assert evaluate_column_function(spark, numbers.whole_part, values, "double") == [
        2,
        -2,
        -(2**63),
        *[None] * 5,
    ]


@pytest.mark.parametrize(
    "values, half_up, half_even",
    [
        ([1.0, 1.01], 1.01, 1.0),
        ([-1.0, -1.01], -1.01, -1.0),
        ([1.01, 1.02, None], 1.02, 1.02),
        ([1e30, 3e30], 2e30, 2e30),
        ([None], None, None),
    ],
)
def test_decimal_mean_rounds_exact_ties(spark, values, half_up, half_even):
    df = create_local_table(spark, zip(values), "x double")
    means_df = df.agg(numbers.decimal_mean(df.x), numbers.decimal_mean(df.x, bround))
    assert means_df.first() == (half_up, half_even)


def test_stddev_upper_bound_uses_population_stddev(spark):
    df = create_local_table(spark, zip([2, 4, 4, 4, 5, 5, 7, 9]), "x int")
    assert df.agg(numbers.stddev_upper_bound(df.x, 2)).first()[0] == pytest.approx(9.0)
