"""Data profiling: completeness, summary statistics, cardinality and value frequencies.

Anything broadcast or collected in this module has only a few rows per input column.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tallymill.functions.identifiers import quoted_col
from tallymill.functions.numbers import finite, is_finite
from tallymill.operators.quantiles import QUARTILES, exact_quantiles
from tallymill.operators.ranking import with_row_number
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import create_local_table

# Above this magnitude, a double lacks the precision to be assigned to a grid cell.
MAX_GRID_VALUE = 1e15

# A column's finite (min, max), or (None, None) if it has no finite values.
_Range = tuple[float, float] | tuple[None, None]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position and type, with ``n_rows`` and its ``non_null`` count."""
    non_null_counts = array(*(count(quoted_col(name)) for name in df.columns))
    counts_df = df.agg(count("*").alias("n_rows"), non_null_counts.alias("filled"))
    stats_df = counts_df.select(
        "n_rows", posexplode("filled").alias("position", "non_null")
    )
    return _attach_column_names(df, stats_df)


def describe(df: DataFrame) -> DataFrame:
    """Extend ``summarize_columns`` with numeric mean, sample stddev, min, max and quartiles.

    Empty strings, NaN and infinities are treated as null, and quartiles are exact. The table is
    scanned once to compute value counts, from which all statistics are derived.
    """
    value, frequency = col("value"), col("count")
    unpivoted_df = _unpivot_values(
        df, [_to_profiling_value(field) for field in df.schema]
    )
    counts_df = materialize(
        unpivoted_df.groupBy("position", finite(value).alias("value")).count()
    )
    is_numeric = col("position").isin(
        [df.columns.index(name) for name in get_numeric_columns(df)]
    )
    numeric_value = when(is_numeric, value)

    non_null_count = F.sum(when(value.isNotNull(), frequency))
    means_df = counts_df.groupBy("position").agg(
        F.sum(frequency).alias("n_rows"),
        non_null_count.alias("non_null"),
        (F.sum(numeric_value * frequency) / non_null_count).alias("mean_value"),
    )
    sum_squares = F.sum(F.pow(numeric_value - col("mean_value"), 2) * frequency)
    sum_squares = when(F.min(numeric_value) == F.max(numeric_value), 0.0).otherwise(
        sum_squares
    )
    quartiles_df = exact_quantiles(
        counts_df.filter(numeric_value.isNotNull()), ["position"]
    )
    stats_df = (
        counts_df.join(broadcast(means_df), "position")
        .groupBy(*means_df.columns)
        .agg(
            sqrt(try_divide(sum_squares, col("non_null") - 1)).alias("std_value"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
        .join(broadcast(quartiles_df), "position", "left")
        .select(*means_df.columns, "std_value", "min_value", *QUARTILES, "max_value")
    )
    return _attach_column_names(df, stats_df).fillna(0, ["n_rows", "non_null"])


def count_column_values(df: DataFrame) -> DataFrame:
    """Return each column's distinct values as strings, including null, with row counts ``n``."""
    counts_df = _count_string_values(df)
    column_name = get(lit(df.columns), col("position")).alias("column_name")
    return counts_df.select(column_name, "value", col("count").alias("n"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct and null counts, and its value if it is constant."""
    counts_df = _count_string_values(df)
    stats_df = counts_df.groupBy("position").agg(
        count("value").alias("n_distinct"),
        F.sum(when(isnull("value"), col("count"))).alias("n_null"),
        F.min("value").alias("value"),
    )
    is_constant = col("n_distinct") == 1
    return (
        _attach_column_names(df, stats_df)
        .fillna(0, ["n_distinct", "n_null"])
        .select(
            "column_name",
            "n_distinct",
            "n_null",
            is_constant.alias("is_constant"),
            when(is_constant, col("value")).alias("only_value"),
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count (``n``) and rank (``rank_no``) value combinations, excluding any containing null."""
    values = [quoted_col(name) for name in columns]
    counts_df = df.groupBy(*values).agg(count("*").alias("n"))
    for value in values:
        counts_df = counts_df.filter(value.isNotNull())
    return with_row_number(counts_df, [desc("n"), *values], "rank_no")


def get_top_value_labels(df: DataFrame, column: str, top_n: int) -> dict[Any, str]:
    """Map a column's ``top_n`` most frequent values to ``crosstab`` labels, such as ``gear_4``."""
    counts_df = (
        df.groupBy(quoted_col(column).alias("value")).count().filter(isnotnull("value"))
    )
    top_rows = counts_df.orderBy(desc("count"), "value").take(top_n)
    return {value: f"{column}_{value}" for value, _ in sorted(top_rows)}


def crosstab(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    labels: Mapping[Any, str],
    other_label: str = "other",
) -> DataFrame:
    """Cross-tabulate two columns, filling empty cells with zero and excluding nulls.

    ``labels`` maps pivot values to output column names. All remaining values are counted under
    ``other_label``, so the output schema does not depend on the data.
    """
    row_key = quoted_col(row_col)
    pivot_value = quoted_col(pivot_col)
    label_counts = [
        count_if(pivot_value == value).alias(label) for value, label in labels.items()
    ]
    other_count = count_if(~pivot_value.isin(list(labels))).alias(other_label)
    return (
        df.filter(row_key.isNotNull() & pivot_value.isNotNull())
        .groupBy(row_key)
        .agg(*label_counts, other_count)
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins.

    The last bin includes the maximum. A constant column has one bin, and a column without values
    has none. The table is scanned twice in total: once for the ranges and once for the counts.
    """
    if not columns or bins < 1:
        raise ValueError("A histogram needs a column and at least one bin")
    values = [quoted_col(name).cast("double") for name in columns]
    ranges = df.agg(
        *(array(F.min(finite(v)), F.max(finite(v))) for v in values)
    ).first()
    histogram_df = _build_empty_bins(df.sparkSession, columns, ranges, bins).join(
        broadcast(_count_bins(_unpivot_values(df, values), ranges, bins)),
        ["position", "bin_no"],
        "left",
    )
    return histogram_df.fillna(0, ["n"]).select(
        "column_name", "bin_no", "n", "lower_edge", "upper_edge"
    )


def grid_density(df: DataFrame, cell_sizes: Mapping[str, float]) -> DataFrame:
    """Count the rows (``n``) in each non-empty grid cell, for use in a binned scatter plot.

    ``cell_sizes`` maps each column to its cell width; the cell index is returned as
    ``<column>_cell``. Rows with a null or NaN coordinate, or one whose magnitude is at least
    ``MAX_GRID_VALUE``, are excluded.
    """
    cell_indices = []
    for name, size in cell_sizes.items():
        value = quoted_col(name)
        df = df.filter((value > -MAX_GRID_VALUE) & (value < MAX_GRID_VALUE))
        cell_indices.append(floor(value / size).alias(f"{name}_cell"))
    return df.groupBy(*cell_indices).agg(count("*").alias("n"))


def _unpivot_values(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Unpivot columns of the same type into ``position`` and ``value`` rows in a single scan.

    Apply transformations after this step. Repeating them for every column of a wide table
    generates a method too large for the JVM to JIT-compile, which then runs ten times slower.
    """
    return df.select(posexplode(array(*values)).alias("position", "value"))


def _count_string_values(df: DataFrame) -> DataFrame:
    unpivoted_df = _unpivot_values(
        df, [quoted_col(name).cast("string") for name in df.columns]
    )
    return unpivoted_df.groupBy("position", "value").count()


def _count_bins(
    unpivoted_df: DataFrame, ranges: Sequence[_Range], bins: int
) -> DataFrame:
    starts = [low or 0.0 for low, _ in ranges]
    spans = [high - low if low != high else 1.0 for low, high in ranges]
    start, span = (get(lit(values), col("position")) for values in (starts, spans))
    bin_no = least(1 + floor((col("value") - start) / span * bins), lit(bins))
    grouped = unpivoted_df.filter(is_finite(col("value"))).groupBy(
        "position", bin_no.alias("bin_no")
    )
    return grouped.agg(count("*").alias("n"))


def _build_empty_bins(
    spark: SparkSession, columns: Sequence[str], ranges: Sequence[_Range], bins: int
) -> DataFrame:
    rows = []
    for position, (name, (low, high)) in enumerate(zip(columns, ranges)):
        if low is not None:
            edges = [low + (high - low) * i / bins for i in range(bins + 1)]
            bin_numbers = range(1, (bins if low < high else 1) + 1)
            rows += [
                (position, name, bin_no, edges[bin_no - 1], edges[bin_no])
                for bin_no in bin_numbers
            ]
    schema = "position int, column_name string, bin_no int, lower_edge double, upper_edge double"
    return create_local_table(spark, rows, schema)


def _to_profiling_value(field: StructField) -> Column:
    """Cast a numeric field to double. Map other types to 0 if present, or null if missing."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, NumericType):
        return value.cast("double")
    return when(
        value != "" if isinstance(field.dataType, StringType) else value.isNotNull(),
        0.0,
    )


def _attach_column_names(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join statistics to column metadata on ``position``, giving one row per column of ``df``."""
    metadata_df = create_local_table(
        df.sparkSession,
        ((i, name, i + 1, data_type) for i, (name, data_type) in enumerate(df.dtypes)),
        "position int, column_name string, column_no int, data_type string",
    )
    return metadata_df.join(broadcast(stats_df), "position", "left").drop("position")
