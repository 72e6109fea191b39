import math
import statistics
from itertools import product

import numpy as np
import pytest

from tallymill.operators.correlation import correlation_matrix, fit_two_predictor_ols
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal


def test_correlation_uses_pairwise_finite_rows(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=400)
    columns = {
        "x": x.tolist(),
        "far": (1e5 + x + rng.normal(size=400)).tolist(),
        "gappy": [
            [None, math.nan, math.inf, -value][i % 4] for i, value in enumerate(x)
        ],
        "partly_constant": [
            0.1 if i % 4 == 3 else 1e12 * value for i, value in enumerate(x)
        ],
        "empty": [None] * 400,
    }
    df = create_local_table(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    expected = []
    for a, b in product(columns, repeat=2):
        pairs = [
            p
            for p in zip(columns[a], columns[b])
            if None not in p and np.isfinite(p).all()
        ]
        both_vary = pairs and all(len(set(values)) > 1 for values in zip(*pairs))
        r = statistics.correlation(*zip(*pairs)) if both_vary else None
        expected.append((a, b, len(pairs), r))
    matrix = correlation_matrix(df, df.columns).collect()
    assert_rows_equal(matrix, expected)
    assert {row.r for row in matrix if row.column_a == row.column_b} == {1.0, None}


def test_ols_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(7)
    a = rng.uniform(0, 20, 500)
    b = 3 * a + rng.normal(size=500)
    y = 3 + 2.5 * a + 0.4 * b + rng.normal(size=500)
    df = create_local_table(spark, zip(y, a, b), "y double, a double, b double")
    coefficients, rss, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(500), a, b]), y, rcond=None
    )
    assert_rows_equal(
        fit_two_predictor_ols(df, "y", "a", "b"),
        [(500, *coefficients, math.sqrt(rss[0] / 500))],
    )


@pytest.mark.parametrize(
    "predictors",
    [
        [],
        [(1, 2), (2, 1)],
        [(0.1, i) for i in range(30)],
        [(i / 7, 3 * i + 1) for i in range(30)],
    ],
    ids=["empty", "two rows", "constant", "collinear"],
)
def test_ols_returns_nulls_without_unique_solution(spark, predictors):
    rows = [(i * i, a, b) for i, (a, b) in enumerate(predictors)]
    fit = fit_two_predictor_ols(
        create_local_table(spark, rows, "y double, a double, b double"), "y", "a", "b"
    )
    assert_rows_equal(fit, [(len(rows), None, None, None, None)])


def test_large_values_do_not_overflow(spark):
    df = create_local_table(
        spark, [(1e80, -3e90), (1.0, 2.0), (2.0, 7.0)], "x double, y double"
    )
    r = {
        (row.column_a, row.column_b): row.r
        for row in correlation_matrix(df, "xy").collect()
    }
    assert r["x", "x"] == r["y", "y"] == 1
    assert -1 <= r["x", "y"] < -0.999999
