"""Commands for data profiling and exploratory analysis."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import profiling
from tallymill.operators.correlation import correlation_matrix
from tallymill.operators.ranking import head_and_tail
from tallymill.plans.profiles.csv_files import profile_csv
from tallymill.sources.text_files import read_csv_inferred

FileFormat = Literal["csv", "parquet"]


def csv_profile(
    spark: SparkSession,
    path: str,
    *,
    first_column: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Profile every column of a CSV file or directory with a header row.

    --first-column names the first column when its header is blank. If no field contains a line
    break, --no-multiline reads large files faster.
    """
    return profile_csv(spark, path, first_column, multiline)


def head_tail(
    spark: SparkSession, path: str, key: str, *, rows: int = 5, read: FileFormat = "csv"
) -> DataFrame:
    """Preview the first and last rows of a table, ordered by a key column."""
    return head_and_tail(_read_input_table(spark, path, read), key, rows)


def distinct_counts(
    spark: SparkSession, path: str, *, read: FileFormat = "csv"
) -> DataFrame:
    """Count distinct values per column to identify constant columns and duplicate ids."""
    return profiling.distinct_counts(_read_input_table(spark, path, read))


def value_counts(
    spark: SparkSession, path: str, *, columns: Sequence[str], read: FileFormat = "csv"
) -> DataFrame:
    """Count and rank the distinct value combinations in the given columns."""
    return profiling.value_counts(_read_input_table(spark, path, read), columns)


def crosstab(
    spark: SparkSession,
    path: str,
    down: str,
    across: str,
    *,
    width: int = 50,
    read: FileFormat = "csv",
) -> DataFrame:
    """Cross-tabulate row counts by two columns, filling empty cells with zero.

    The --width most frequent values of ACROSS are pivoted into columns; the rest are grouped
    under "other".
    """
    df = _read_input_table(spark, path, read)
    return profiling.crosstab(
        df, down, across, profiling.get_top_value_labels(df, across, width)
    )


def histograms(
    spark: SparkSession,
    path: str,
    *,
    columns: Sequence[str] = (),
    bins: int = 10,
    read: FileFormat = "csv",
) -> DataFrame:
    """Compute equal-width histograms for the given columns, or all numeric columns by default."""
    df = _read_input_table(spark, path, read)
    return profiling.histograms(df, columns or profiling.get_numeric_columns(df), bins)


def correlations(
    spark: SparkSession,
    path: str,
    *,
    columns: Sequence[str] = (),
    read: FileFormat = "csv",
) -> DataFrame:
    """Compute pairwise correlations for the given columns, or all numeric columns by default."""
    df = _read_input_table(spark, path, read)
    return correlation_matrix(df, columns or profiling.get_numeric_columns(df))


def density(
    spark: SparkSession,
    path: str,
    x: str,
    y: str,
    *,
    x_step: float = 1.0,
    y_step: float = 1.0,
    read: FileFormat = "csv",
) -> DataFrame:
    """Compute a 2D histogram of two columns, as a scalable alternative to a scatter plot."""
    return profiling.grid_density(
        _read_input_table(spark, path, read), {x: x_step, y: y_step}
    )


def _read_input_table(
    spark: SparkSession, path: str, file_format: FileFormat
) -> DataFrame:
    return (
        read_csv_inferred(spark, path)
        if file_format == "csv"
        else spark.read.parquet(path)
    )
