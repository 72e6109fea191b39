"""GDP reports and jobs that run against a data directory.

Jobs that modify tables write to a scratch store initialized from the directory's tables, so the
input data is never changed.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.gdp import (
    api,
    cleaning,
    etl,
    extracts,
    history,
    pages,
    reports,
    update,
    wide,
)
from tallymill.plans.gdp.saved_files import (
    GDP_PAGE,
    REGION_PAGE,
    filter_successful_downloads,
)
from tallymill.plans.gdp.store import GdpStore
from tallymill.plans.gdp.store_sql import query_store, get_report_sql
from tallymill.plans.runlog.queries import AS_OF
from tallymill.sources.catalog import create_scratch_database
from tallymill.sources.scratch import materialize, make_scratch_path
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import read_table

WIDE_PERIODS = (
    "2020",
    "2021",
    "2022-1",
    "2022-2",
    "2023-1",
    "2023-2",
    "2024-1",
    "2024-2",
)


def gdp_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of the GDP table on every saved page.

    One row per ``file_id`` and ``row_idx``, where row 0 is the total. The country and each
    source's forecast and year retain their footnotes and commas, so the cleaned output can be
    validated against them.
    """
    return pages.parse_gdp_table(_read_pages(spark, data_dir, GDP_PAGE))


def region_page_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and their members from every saved region page.

    Columns: ``file_id``, ``region_name``, ``member_no``, ``country``. Regions can overlap, and
    duplicates are kept. Names are normalized because they are the join key to the GDP table and
    must match exactly.
    """
    return pages.parse_region_members(_read_pages(spark, data_dir, REGION_PAGE))


def gdp_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged extracts with one row per country and source.

    Columns: ``file_id``, ``row_idx``, ``source_name``, ``country``, ``forecast``, ``year_text``.
    Values are raw strings. A truncated extract produces no rows.
    """
    return extracts.unpivot_by_source(_read_source_files(spark, data_dir))


def gdp_staged_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged extracts with one row per country and one struct column per source."""
    return extracts.parse_nested_rows(_read_source_files(spark, data_dir)).drop(
        "dataset_id", "saved_at"
    )


def gdp_transform_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged extracts and quarantine the rows that fail validation.

    Returns every row except the total, with its ``country``, ``gdp_usd_billion`` and
    ``reject_reason``: ``no_country``, ``no_value``, ``bad_number``, or null for a valid row.
    """
    cleaned = materialize(extracts.clean_extracts(_read_source_files(spark, data_dir)))
    quarantine = cleaning.get_quarantine_table(
        spark, make_scratch_path(spark, "gdp_quarantine")
    )
    quarantine.replace(cleaning.filter_rejected(cleaned))
    return cleaned.select(
        "file_id", "row_idx", "country", reports.GDP_COLUMN, "reject_reason"
    )


def gdp_api_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP by country and year from each dataset's latest API responses.

    Columns: ``dataset_id``, ``code``, ``gdp_year``, ``country``, ``gdp_usd_billion``. Unlabelled
    codes are country aggregates and are dropped.
    """
    return api.parse_yearly_values(_read_source_files(spark, data_dir))


def gdp_api_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 2025 GDP from the API responses, with a flag for large economies.

    One row per dataset and labelled ``code``. Missing values are reported as -1, and
    ``over_100`` is true for a GDP of at least 100 billion.
    """
    return api.build_year_report(_read_source_files(spark, data_dir), 2025)


def gdp_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean and load each dataset's latest pages, and return the stored GDP table.

    Returns ``dataset_id``, ``row_idx``, ``file_id``, ``country`` and ``gdp_usd_billion``. The job
    also stages the raw rows, quarantines invalid ones, loads regions for datasets that have
    none, and logs each step.
    """
    return etl.run(
        _create_scratch_store(spark, data_dir), _read_source_files(spark, data_dir)
    )


def gdp_staged_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset's latest staged extract into the GDP table, and return the table.

    ``file_id`` identifies a row's source extract. It is null for datasets that had nothing to load
    and kept their existing rows. Rejected rows are quarantined, and both steps are logged.
    """
    stored = etl.load_extracts(
        _create_scratch_store(spark, data_dir), _read_source_files(spark, data_dir)
    )
    return stored.select(
        "dataset_id", "row_idx", "country", reports.GDP_COLUMN, "file_id"
    )


def gdp_store_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same ETL as ``gdp_etl_job``, then query the store for regional averages in SQL.

    ``avg_gdp`` is the average GDP of a region's five largest economies, ignoring nulls.
    """
    store = _create_scratch_store(spark, data_dir)
    etl.run(store, _read_source_files(spark, data_dir))
    return query_store(store, get_report_sql("region_top5_average"))


def gdp_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank large economies and regional averages directly from the latest pages.

    ``report`` is ``over_100`` for a country and ``region_top5`` for a regional average. Each row
    has an ``entry_name``, a ``gdp_usd_billion`` and a ``rank_no`` within its dataset and report.
    """
    return etl.build_report_from_pages(_read_source_files(spark, data_dir))


def gdp_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the datasets that are stale as of 15 January 2025, and return the full GDP table.

    The data changes only twice a year, so datasets loaded in the last five months are skipped.
    Each row's ``origin`` is ``fresh``, ``reloaded`` or ``stale_kept``; a dataset never mixes old
    and new rows.
    """
    return etl.refresh(
        _create_scratch_store(spark, data_dir),
        _read_source_files(spark, data_dir),
        AS_OF,
    )


def gdp_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the datasets that are stale as of 15 January 2025, and return the history.

    A refresh overwrites current values, so they are first archived under the release period of
    their last load. Each row's ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    run_log = read_table(spark, data_dir, "run_log")
    return history.archive_stale(
        *_load_history_and_current(spark, data_dir), run_log, AS_OF
    )


def gdp_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP for 2020, backfilling from the API responses where the history lacks that year.

    One row per dataset and country, with an ``origin`` of ``stored`` or ``backfilled``. Only
    countries already present in the dataset are backfilled.
    """
    files = _read_source_files(spark, data_dir)
    return history.get_or_backfill_period(
        *_load_history_and_current(spark, data_dir), files, "2020"
    )


def gdp_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and reload datasets stale as of 15 January 2025, then rank countries and regions.

    The output schema matches ``gdp_report_job``. Unlike that job, this one parses pages only for
    stale datasets, and maintains the history table.
    """
    return update.refresh_and_rank(
        _create_scratch_store(spark, data_dir),
        _read_source_files(spark, data_dir),
        AS_OF,
    )


def gdp_period_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries and regions for 2020, first backfilling the year where it is missing."""
    return update.refresh_and_rank(
        _create_scratch_store(spark, data_dir),
        _read_source_files(spark, data_dir),
        AS_OF,
        "2020",
    )


def gdp_history_add_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the current countries that are missing from release 2024-1.

    Returns all rows for the release. Rows flagged ``is_new`` were inserted with a null GDP and
    show which values still need to be filled in.
    """
    return history.add_missing_countries(
        *_load_history_and_current(spark, data_dir), "2024-1"
    )


def gdp_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the history into a table with one column per period, through release 2024-2.

    One row per dataset and country, with columns such as ``gdp_2020`` and ``gdp_2024_1``. Columns
    for periods with no rows are added without rewriting any data files.
    """
    history_rows = read_table(spark, data_dir, "gdp_past")
    table_name = f"{create_scratch_database(spark, 'gdp')}.history_wide"
    wide.write_wide_table(
        history_rows, table_name, wide.find_existing_periods(history_rows, WIDE_PERIODS)
    )
    for period in WIDE_PERIODS:
        wide.add_period_column(spark, table_name, period)
    period_columns = map(wide.period_column, WIDE_PERIODS)
    return spark.table(table_name).select("dataset_id", "country", *period_columns)


def gdp_period_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods available in each dataset's history, and flag malformed period keys.

    One row per dataset and ``period_key``, with ``is_valid``, ``period_year``, ``period_half``,
    the number of ``countries`` and the number that have a finite GDP (``with_value``).
    """
    return history.build_period_catalog(read_table(spark, data_dir, "gdp_past"))


def gdp_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's latest archived release with its current rows.

    One row per country in either, with ``old_gdp``, ``new_gdp`` and an ``outcome`` of ``added``,
    ``removed``, ``same`` or ``changed``. Backfilled years do not count as releases.
    """
    current = read_table(spark, data_dir, "gdp_current")
    return history.release_changes(current, read_table(spark, data_dir, "gdp_past"))


def gdp_over_100_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each dataset's stored economies with a GDP of at least 100 billion dollars.

    ``strictly_over`` is false at exactly 100, for consumers that need an exclusive threshold.
    Ties are broken by country name.
    """
    return reports.large_economies(read_table(spark, data_dir, "gdp_current"))


def region_top5_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest economies in each region.

    Columns: ``dataset_id``, ``region_name``, ``rank_no``, ``country``, ``gdp_usd_billion``. A
    country is ranked in every region that lists it, and missing values rank last.
    """
    return reports.region_leaders(*_read_economies_and_members(spark, data_dir))


def region_top5_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average GDP of each region's five largest economies.

    Nulls can be interpreted in two ways, so both averages are returned: ``avg_gdp`` ignores them
    and ``avg_gdp_null_as_zero`` treats them as zero. ``n_used`` is below five in small regions.
    """
    return reports.region_averages(*_read_economies_and_members(spark, data_dir))


def region_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each region's countries and their GDP in whole billions into an array.

    ``members`` is sorted by country name and never truncated; ``n_members`` is its length.
    """
    return reports.build_member_lists(*_read_economies_and_members(spark, data_dir))


def region_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country names that are unmatched in the join of the GDP and region tables.

    The reports join on exact names, so a spelling mismatch silently drops a country.
    ``missing_from`` is the table that lacks the name, and ``n_rows`` is its row count in the other.
    """
    return reports.unmatched_names(*_read_economies_and_members(spark, data_dir))


def _read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gdp_source_files")


def _read_pages(spark: SparkSession, data_dir: str, file_kind: str) -> DataFrame:
    return filter_successful_downloads(
        _read_source_files(spark, data_dir), file_kind
    ).select("file_id", "body")


def _read_economies_and_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "gdp_current"), read_table(
        spark, data_dir, "region_members"
    )


def _load_history_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[StoredTable, DataFrame]:
    return _create_scratch_store(spark, data_dir).history, read_table(
        spark, data_dir, "gdp_current"
    )


def _create_scratch_store(spark: SparkSession, data_dir: str) -> GdpStore:
    return GdpStore(spark, make_scratch_path(spark, "gdp_store"), start_from=data_dir)
