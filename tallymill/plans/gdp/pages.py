"""Parse saved web pages into rows. All input columns except ``body`` are passed through."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, get, inline, posexplode, transform

from tallymill.functions.names import repair_name
from tallymill.functions.text import split_lines
from tallymill.operators.partitioning import repartition_if_small
from tallymill.sources.html import extract_lists_by_heading, extract_table_rows

# CSS classes of the GDP table and of the region table's container element.
GDP_TABLE_CLASS = "wikitable"
REGION_CONTAINER_CLASS = "fancy"

# GDP table columns: the country, then a forecast (in millions) and its year for each source.
PAGE_COLUMNS = (
    "country",
    "imf_forecast",
    "imf_year",
    "wb_forecast",
    "wb_year",
    "un_forecast",
    "un_year",
)


def parse_gdp_table(pages: DataFrame) -> DataFrame:
    """Parse the raw cells of each page's GDP table. ``row_idx`` 0 is the total row."""
    passthrough_columns = pages.drop("body").columns
    rows = extract_table_rows(col("body"), GDP_TABLE_CLASS, len(PAGE_COLUMNS))
    cells = (get("cells", i).alias(name) for i, name in enumerate(PAGE_COLUMNS))
    exploded = repartition_if_small(pages).select(
        *passthrough_columns, posexplode(rows).alias("row_idx", "cells")
    )
    return exploded.select(*passthrough_columns, "row_idx", *cells)


def parse_region_members(pages: DataFrame) -> DataFrame:
    """Parse each page's region members, normalizing names and numbering them in list order."""
    passthrough_columns = pages.drop("body").columns
    regions = extract_lists_by_heading(col("body"), REGION_CONTAINER_CLASS)
    member_lists = repartition_if_small(pages).select(
        *passthrough_columns, inline(regions)
    )
    names = array_remove(transform(split_lines(col("paragraphs")), repair_name), "")
    members = member_lists.select(
        *passthrough_columns, "heading", posexplode(names).alias("position", "country")
    )
    return members.select(
        *passthrough_columns,
        col("heading").alias("region_name"),
        (col("position") + 1).alias("member_no"),
        "country",
    )
