"""Clean and validate raw GDP table rows, and convert their values to billions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, trim, when

from tallymill.functions.names import strip_footnotes
from tallymill.functions.numbers import millions_to_billions, parse_grouped_integer
from tallymill.operators.partitioning import with_pushdown_barrier
from tallymill.sources.stored import StoredTable

# Placeholder that the source tables use for a missing value.
MISSING_VALUE_MARKER = "—"


def clean_rows(raw_rows: DataFrame) -> DataFrame:
    """Clean rows with ``row_idx``, ``country`` and ``imf_forecast``, excluding the total row.

    Adds ``gdp_usd_billion`` and ``reject_reason``, and preserves the original strings in
    ``raw_country`` and ``raw_forecast``. A dash marks a known missing value: the row gets a null
    GDP but is not rejected.
    """
    country = col("country")
    forecast_text = col("figure")
    millions = col("millions")
    parsed = (
        raw_rows.filter(col("row_idx") > 0)
        .withColumnsRenamed({"country": "raw_country", "imf_forecast": "raw_forecast"})
        .withColumn("country", strip_footnotes(col("raw_country")))
        .withColumn("figure", trim(strip_footnotes(col("raw_forecast"))))
        .withColumn("millions", parse_grouped_integer(forecast_text))
    )
    reject_reason = (
        when(country.isNull(), "no_country")
        .when(forecast_text.isNull(), "no_value")
        .when(millions.isNull() & (forecast_text != MISSING_VALUE_MARKER), "bad_number")
    )
    billions = when(country.isNotNull(), millions_to_billions(millions))
    cleaned = with_pushdown_barrier(
        parsed, gdp_usd_billion=billions, reject_reason=reject_reason
    )
    return cleaned.drop("figure", "millions")


def filter_accepted(cleaned: DataFrame) -> DataFrame:
    """Return the rows that passed validation and can be loaded."""
    return cleaned.filter(isnull("reject_reason"))


def filter_rejected(cleaned: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return cleaned.filter(isnotnull("reject_reason"))


def get_quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table for rejected rows, with the columns needed to trace and fix them."""
    schema = """
        dataset_id bigint, file_id bigint, row_idx int, raw_country string, raw_forecast string,
        reject_reason string"""
    return StoredTable(spark, folder, schema, key=["file_id"])
