"""Profile CSV data with an unknown schema."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.profiling import describe
from tallymill.sources.text_files import read_csv_inferred


def profile_csv(
    spark: SparkSession,
    path: str,
    first_column: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Return each column's inferred type, non-null count and summary statistics.

    ``path`` is a CSV file or directory. ``first_column`` names the first column if its header is
    blank, as it is when R or pandas writes an index.
    """
    return describe(read_csv_inferred(spark, path, first_column, multiline))
