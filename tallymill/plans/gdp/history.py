"""Maintain and query the GDP history table, which has one row per dataset, country and period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallymill.functions import periods
from tallymill.functions.numbers import finite, round_two_decimals
from tallymill.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    anti_join,
)
from tallymill.operators.mutations import find_missing_keys, update_from, upsert
from tallymill.plans.gdp.api import parse_yearly_values
from tallymill.plans.gdp.reports import GDP_COLUMN
from tallymill.plans.gdp.store import HISTORY_KEY
from tallymill.plans.runlog.analysis import compute_freshness
from tallymill.sources.stored import StoredTable

_DATASET_KEY = ["dataset_id"]
_COUNTRY_KEY = ["dataset_id", "country"]


def archive_stale(
    history: StoredTable, current: DataFrame, run_log: DataFrame, as_of: date
) -> DataFrame:
    """Archive the values that a refresh would overwrite, keyed by their release period.

    Call this before ``etl.refresh``. Returns the full history with an ``outcome`` column. Only
    the archived rows are written, and the write is idempotent.
    """
    existing = history.read()
    return upsert(
        existing,
        archive(history, current, find_stale_releases(run_log, as_of)),
        HISTORY_KEY,
    )


def find_stale_releases(run_log: DataFrame, as_of: date) -> DataFrame:
    """Return the datasets whose last load is stale, with that load's release as ``period_key``."""
    stale = compute_freshness(run_log, as_of).filter(
        ~col("is_fresh") & isnotnull("loaded_at")
    )
    return stale.select("dataset_id", col("release_period").alias("period_key"))


def archive(history: StoredTable, current: DataFrame, releases: DataFrame) -> DataFrame:
    """Upsert and return current values for the datasets in ``releases``, by ``period_key``."""
    return history.upsert(
        lookup_join(_deduplicate_countries(current), releases, _DATASET_KEY)
    )


def add_missing_countries(
    history: StoredTable, current: DataFrame, period: str
) -> DataFrame:
    """Insert a row with null GDP for each current country that is missing from ``period``.

    Returns all rows for the period, with ``is_new`` true for the inserted ones.
    """
    stored = _filter_by_period(history.read(), periods.validate_period_key(period))
    missing = find_missing_keys(stored, current, _COUNTRY_KEY).withColumn(
        "period_key", lit(period)
    )
    inserted = history.append(missing)
    rows = stored.withColumn("is_new", lit(False)).union(
        inserted.select("*", lit(True))
    )
    return rows.drop("period_key")


def get_or_backfill_period(
    history: StoredTable, current: DataFrame, files: DataFrame, period: str
) -> DataFrame:
    """Return each country's GDP for ``period``, or its current GDP if ``period`` is empty.

    ``period`` is ``yyyy``, ``yyyy-1`` or ``yyyy-2``. A dataset without the requested half-year
    falls back to the full year. If that is also missing, the year is backfilled from the API
    responses in ``files``. ``origin`` is ``current``, ``stored`` or ``backfilled``.
    """

    def select_with_origin(rows: DataFrame, origin: str) -> DataFrame:
        return rows.select(*_COUNTRY_KEY, GDP_COLUMN, lit(origin).alias("origin"))

    if not period:
        return select_with_origin(current, "current")
    year = periods.validate_period_key(period)[:4]
    existing = history.read()
    stored = _filter_by_period(existing, period)
    if period != year:
        stored = stored.unionByName(
            anti_join(_filter_by_period(existing, year), stored, _DATASET_KEY)
        )

    countries = existing.select(*_COUNTRY_KEY).union(current.select(*_COUNTRY_KEY))
    missing_keys = anti_join(countries.distinct(), stored, _DATASET_KEY)
    api_values = (
        parse_yearly_values(files, skipped=stored)
        .filter(col("gdp_year") == int(year))
        .groupBy(*_COUNTRY_KEY)
        .agg(round_two_decimals(max_by(GDP_COLUMN, "code")).alias(GDP_COLUMN))
    )
    backfilled = update_from(missing_keys, api_values, _COUNTRY_KEY).withColumn(
        "period_key", lit(year)
    )
    return select_with_origin(stored, "stored").union(
        select_with_origin(history.append(backfilled), "backfilled")
    )


def build_period_catalog(history: DataFrame) -> DataFrame:
    """List each dataset's periods with completeness counts and a key validity flag."""
    period_key = col("period_key")
    counts = history.groupBy("dataset_id", period_key).agg(
        count("*").alias("countries"),
        count(finite(col(GDP_COLUMN))).alias("with_value"),
    )
    return counts.select(
        "dataset_id",
        period_key,
        periods.is_period_key(period_key).alias("is_valid"),
        periods.period_year(period_key).alias("period_year"),
        periods.period_half(period_key).alias("period_half"),
        "countries",
        "with_value",
    )


def release_changes(current: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each dataset's current rows with its latest archived release, by country."""
    releases = history.filter(periods.is_release_key(col("period_key")))
    latest = releases.groupBy("dataset_id").agg(F.max("period_key").alias("period_key"))
    latest = broadcast_if_small(
        semi_join(latest, current, _DATASET_KEY, is_unique=True)
    )
    old = lookup_join(history, latest, ["dataset_id", "period_key"])
    new = lookup_join(_deduplicate_countries(current), latest, _DATASET_KEY)
    gdp_struct = struct(finite(col(GDP_COLUMN)).alias("gdp"))
    joined = old.withColumn("old", gdp_struct).join(
        new.withColumn("new", gdp_struct), HISTORY_KEY, "full"
    )
    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(equal_null("old.gdp", "new.gdp"), "same")
        .otherwise("changed")
    )
    return joined.select(
        *HISTORY_KEY,
        col("old.gdp").alias("old_gdp"),
        col("new.gdp").alias("new_gdp"),
        outcome.alias("outcome"),
    )


def _filter_by_period(history: DataFrame, period: str) -> DataFrame:
    return history.filter(col("period_key") == period)


def _deduplicate_countries(current: DataFrame) -> DataFrame:
    """Deduplicate by dataset and country, keeping the value with the highest ``row_idx``."""
    return current.groupBy(*_COUNTRY_KEY).agg(
        max_by(GDP_COLUMN, "row_idx").alias(GDP_COLUMN)
    )
