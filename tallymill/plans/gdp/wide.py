"""Pivot the GDP history into a catalog table with one column per period, to compare years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymill.functions.periods import validate_period_key
from tallymill.plans.gdp.reports import GDP_COLUMN
from tallymill.sources.catalog import add_column_if_absent, save_table


def period_column(period: str) -> str:
    """Return the column name for a period, e.g. ``gdp_2024_1`` for ``2024-1``."""
    return "gdp_" + validate_period_key(period).replace("-", "_")


def find_existing_periods(history: DataFrame, periods: Sequence[str]) -> list[str]:
    """Return the sorted subset of ``periods`` present in the history."""
    period_keys = history.select("period_key").filter(col("period_key").isin(*periods))
    return sorted(row.period_key for row in period_keys.distinct().collect())


def write_wide_table(
    history: DataFrame, table_name: str, periods: Sequence[str]
) -> DataFrame:
    """Overwrite the wide table with one row per dataset and country and one column per period."""
    pivot_cols = [
        F.max(when(col("period_key") == period, col(GDP_COLUMN))).alias(
            period_column(period)
        )
        for period in periods
    ]
    key_cols = ["dataset_id", "country"]
    pivoted = (
        history.groupBy(*key_cols).agg(*pivot_cols)
        if pivot_cols
        else history.select(*key_cols).distinct()
    )
    return save_table(pivoted, table_name, "replace")


def add_period_column(spark: SparkSession, table_name: str, period: str) -> bool:
    """Add the period's column to the table if it is missing, and return whether it was added."""
    return add_column_if_absent(spark, table_name, period_column(period), "double")
