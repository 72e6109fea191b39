"""Parse staged extracts: GDP tables saved by pandas as column-oriented JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, get, inline, lit, struct

from tallymill.operators.partitioning import with_pushdown_barrier, repartition_if_small
from tallymill.plans.gdp.cleaning import clean_rows
from tallymill.plans.gdp.saved_files import STAGED_JSON
from tallymill.sources.json_bodies import parse_document, transpose_columns_to_rows

# Two-level column header: the institutions that estimate GDP, and the fields each one reports.
SOURCES = ("IMF", "WB", "UN")
FIELDS = ("Forecast", "Year")
COUNTRY_KEY = "('Country', '')"

_ROW_NUMBER_PATTERN = r"\A(?:0|[1-9][0-9]{0,8})\z"
_FILE_COLUMNS = ("dataset_id", "file_id", "saved_at")


def parse_nested_rows(files: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Parse the raw rows of every valid extract, with one struct column per source.

    Each struct is named after its source and has the fields ``forecast`` and ``year_text``.
    """
    column_keys = [
        COUNTRY_KEY,
        *(str((source, field)) for source in sources for field in FIELDS),
    ]
    staged = repartition_if_small(files.where(col("file_kind") == STAGED_JSON))
    documents = with_pushdown_barrier(
        staged, document=parse_document(col("body"), files.sparkSession)
    )
    row_entries = explode(
        transpose_columns_to_rows(col("document"), column_keys)
    ).alias("row_key", "cells")
    rows = documents.select(*_FILE_COLUMNS, row_entries).where(
        col("row_key").rlike(_ROW_NUMBER_PATTERN)
    )
    estimates = (
        struct(
            get("cells", 2 * i + 1).alias("forecast"),
            get("cells", 2 * i + 2).alias("year_text"),
        ).alias(source)
        for i, source in enumerate(sources)
    )
    return rows.select(
        *_FILE_COLUMNS,
        col("row_key").try_cast("int").alias("row_idx"),
        get("cells", 0).alias("country"),
        *estimates,
    )


def unpivot_by_source(files: DataFrame) -> DataFrame:
    """Unpivot the output of ``parse_nested_rows`` to one row per country and ``source_name``."""
    estimates = (
        struct(lit(source).alias("source_name"), f"{source}.*") for source in SOURCES
    )
    rows = parse_nested_rows(files).select("*", inline(array(*estimates)))
    return rows.select(
        "file_id", "row_idx", "source_name", "country", "forecast", "year_text"
    )


def clean_extracts(files: DataFrame) -> DataFrame:
    """Parse the country rows of every valid extract and clean them with ``clean_rows``."""
    rows = parse_nested_rows(files, ["IMF"])
    return clean_rows(rows.withColumn("imf_forecast", col("IMF.forecast")).drop("IMF"))
