"""Parse GDP by country and year from saved API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
    map_values,
    map_zip_with,
    struct,
    transform_values,
    try_element_at,
    try_variant_get,
)

from tallymill.plans.gdp.reports import LARGE_ECONOMY_THRESHOLD
from tallymill.plans.gdp.saved_files import (
    API_COUNTRIES,
    API_VALUES,
    get_latest_downloads,
)
from tallymill.sources.json_bodies import parse_json_number, parse_document

# API indicator code for GDP in billions of dollars at current prices.
GDP_INDICATOR = "NGDPD"

# Sentinel used in the yearly report when a country has no GDP value.
NOT_REPORTED = -1.0


def parse_country_series(
    files: DataFrame, indicator: str = GDP_INDICATOR, skipped: DataFrame | None = None
) -> DataFrame:
    """Parse ``code``, ``country`` and the ``by_year`` map from each dataset's latest responses.

    Unlabelled codes are country aggregates and are dropped. A dataset's two responses are
    joined before they are exploded, which avoids shuffling the exploded rows. Responses for the
    datasets in ``skipped`` are not parsed.
    """
    values = get_latest_downloads(files, API_VALUES, skipped).alias(API_VALUES)
    countries = get_latest_downloads(files, API_COUNTRIES).alias(API_COUNTRIES)
    labels = _extract_map_by_code(
        files, API_COUNTRIES, "$.countries", "struct<label:string>"
    )
    series = _extract_map_by_code(
        files, API_VALUES, f'$.values["{indicator}"]', "map<string,variant>"
    )
    # Default to an empty map to distinguish a code with no years from a missing code.
    series = transform_values(series, lambda _, years: coalesce(years, create_map()))

    def build_entry(code: Column, country_info: Column, years: Column) -> Column:
        return struct(
            code.alias("code"),
            country_info["label"].alias("country"),
            years.alias("by_year"),
        )

    entries = inline(map_values(map_zip_with(labels, series, build_entry)))
    rows = values.join(countries, "dataset_id").select("dataset_id", entries)
    return rows.filter(isnotnull("country") & isnotnull("by_year"))


def parse_yearly_values(
    files: DataFrame, skipped: DataFrame | None = None
) -> DataFrame:
    """Return one row per dataset, labelled code and year. Non-numeric values become null."""
    entries = explode("by_year").alias("year_key", "entry")
    return (
        parse_country_series(files, skipped=skipped)
        .select("dataset_id", "code", "country", entries)
        .filter(col("year_key").rlike(r"\A[0-9]{4}\z"))
        .select(
            "dataset_id",
            "code",
            col("year_key").try_cast("int").alias("gdp_year"),
            "country",
            parse_json_number(col("entry")).alias("gdp_usd_billion"),
        )
    )


def build_year_report(files: DataFrame, year: int) -> DataFrame:
    """Return each labelled code's GDP for ``year``, with a flag for large economies."""
    entry = try_element_at("by_year", lit(f"{year:04d}"))
    value = coalesce(parse_json_number(entry), lit(NOT_REPORTED))
    return (
        parse_country_series(files)
        .select("dataset_id", "code", "country", value.alias("gdp_usd_billion"))
        .withColumn("over_100", col("gdp_usd_billion") >= LARGE_ECONOMY_THRESHOLD)
    )


def _extract_map_by_code(
    files: DataFrame, file_kind: str, json_path: str, value_type: str
) -> Column:
    document = parse_document(col(f"{file_kind}.body"), files.sparkSession)
    return try_variant_get(document, json_path, f"map<string,{value_type}>")
