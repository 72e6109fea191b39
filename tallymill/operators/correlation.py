"""Correlation and linear regression over numeric columns."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.functions.identifiers import quoted_col
from tallymill.functions.numbers import finite
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import create_local_table

# Predictors whose squared correlation is this close to 1 are collinear at double precision.
COLLINEAR_TOLERANCE = 1e-12

_MOMENTS_SCHEMA = pa.schema(
    [("pair", pa.int32()), ("n", pa.int64())]
    + [(name, pa.float64()) for name in ("mean_x", "mean_y", "xx", "yy", "xy")]
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair, over the ``n`` rows where both are finite.

    ``r`` is null if either column is constant over those rows. The table is scanned once: each
    Arrow batch is reduced to centered sums per column pair, which Spark then merges.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    matrix_entries = {
        (a, b, i) for i, pair in enumerate(pairs) for a, b in (pair, pair[::-1])
    }
    schema = "column_a string, column_b string, pair int"
    matrix = create_local_table(df.sparkSession, sorted(matrix_entries), schema)

    numeric_df = df.select(*(quoted_col(name).cast("double") for name in columns))
    moments = materialize(
        numeric_df.mapInArrow(
            _compute_batch_moments, from_arrow_schema(_MOMENTS_SCHEMA)
        )
    )
    n = col("n")
    global_means = moments.groupBy("pair").agg(
        *(
            (F.sum(n * col(f"mean_{axis}")) / F.sum(n)).alias(f"centre_{axis}")
            for axis in "xy"
        )
    )

    def comoment(a: str, b: str) -> Column:
        delta_a, delta_b = (
            col(f"mean_{axis}") - col(f"centre_{axis}") for axis in (a, b)
        )
        return F.sum(col(a + b) + n * delta_a * delta_b)

    def has_variance(axis: str) -> Column:
        return (F.max(axis + axis) > 0) | (
            F.min(f"mean_{axis}") < F.max(f"mean_{axis}")
        )

    scale = finite(sqrt(comoment("x", "x")) * sqrt(comoment("y", "y")))
    r = when(
        has_variance("x") & has_variance("y"),
        finite(try_divide(comoment("x", "y"), scale)),
    )
    # Both broadcast tables are small: one row per column pair.
    correlations = (
        moments.join(broadcast(global_means), "pair")
        .groupBy("pair")
        .agg(F.sum(n).alias("n"), r.alias("r"))
    )
    cells = (
        matrix.join(broadcast(correlations), "pair", "left")
        .fillna(0, ["n"])
        .drop("pair")
    )
    # Correct for rounding error: clamp r to [-1, 1] and make the diagonal exactly 1.
    is_perfect = (F.abs("r") > 1) | (col("column_a") == col("column_b"))
    return cells.withColumn("r", when(is_perfect, signum("r")).otherwise(col("r")))


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        is_finite = [np.isfinite(column) for column in values]
        rows = []
        for pair_id, (i, j) in enumerate(
            combinations_with_replacement(range(len(values)), 2)
        ):
            mask = is_finite[i] & is_finite[j]
            if mask.any():
                (mean_x, x), (mean_y, y) = _center_values(
                    values[i][mask]
                ), _center_values(values[j][mask])
                moments = pair_id, x.size, mean_x, mean_y, x @ x, y @ y, x @ y
                rows.append(dict(zip(_MOMENTS_SCHEMA.names, moments)))
        yield pa.RecordBatch.from_pylist(rows, _MOMENTS_SCHEMA)


def _center_values(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the deviations from it. Both are exact for constant input."""
    deviations = values - values[0]
    offset = deviations.sum() / values.size
    deviations -= offset
    return values[0] + offset, deviations


def fit_two_predictor_ols(df: DataFrame, target: str, x1: str, x2: str) -> DataFrame:
    """Regress ``target`` on two predictors by least squares in one pass. Values must be finite.

    Returns one row: ``n``, ``intercept``, ``first_slope``, ``second_slope`` and ``rmse``. If the
    predictors are constant or collinear, there is no unique solution and all but ``n`` are null.
    """
    moments = df.agg(
        count("*").alias("n"),
        ((F.min(x1) < F.max(x1)) & (F.min(x2) < F.max(x2))).alias("both_vary"),
        avg(x1).alias("a"),
        avg(x2).alias("b"),
        avg(target).alias("y"),
        var_pop(x1).alias("aa"),
        var_pop(x2).alias("bb"),
        var_pop(target).alias("yy"),
        covar_pop(x1, x2).alias("ab"),
        covar_pop(x1, target).alias("ay"),
        covar_pop(x2, target).alias("by"),
    )
    a, b, y, aa, bb, yy, ab, ay, by = map(col, moments.columns[2:])
    determinant = aa * bb - ab * ab
    has_unique_solution = col("both_vary") & (
        determinant > COLLINEAR_TOLERANCE * aa * bb
    )
    slopes = {
        "first_slope": when(has_unique_solution, (ay * bb - by * ab) / determinant),
        "second_slope": when(has_unique_solution, (by * aa - ay * ab) / determinant),
    }
    slope_a, slope_b = map(col, slopes)
    residual_variance = yy - slope_a * ay - slope_b * by
    return moments.withColumns(slopes).select(
        "n",
        (y - slope_a * a - slope_b * b).alias("intercept"),
        *slopes,
        when(residual_variance < 0, 0.0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    )
