"""Commands for the GDP jobs. FILES is the source files table; STORE is the GDP store directory."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.gdp import api, etl, history, reports, update
from tallymill.plans.gdp.saved_files import read_source_files
from tallymill.plans.gdp.store import GdpStore
from tallymill.plans.gdp.store_sql import SqlReport, query_store, get_report_sql
from tallymill.plans.runlog.analysis import (
    compute_freshness,
    restart_points,
    step_durations,
)
from tallymill.plans.runlog.lines import read_log_files
from tallymill.sources.tables import read_with_table_schema

StoredReport = Literal[
    "large-economies",
    "region-leaders",
    "region-averages",
    "region-members",
    "unmatched-names",
    "periods",
    "release-changes",
    "quarantine",
    "restart-points",
    "step-durations",
]


def gdp_gather(spark: SparkSession, downloads: str) -> DataFrame:
    """Build the source files table from a directory laid out as <dataset id>/<kind>/<name>."""
    return read_source_files(spark, downloads)


def gdp_import(spark: SparkSession, data: str, store: str) -> DataFrame:
    """Import the current, history, region and log tables from a data directory into a GDP store."""
    GdpStore(spark, store, start_from=data).compact()
    return GdpStore(spark, store).current.read()


def gdp_update(
    spark: SparkSession, files: str, store: str, *, as_of: date, period: str = ""
) -> DataFrame:
    """Load any stale or missing data for a period, then rank large economies and regions.

    Without --period, stale datasets are archived and reloaded first. With yyyy, yyyy-1 or yyyy-2,
    a missing year is backfilled from API responses. Rerun the command to resume an interrupted run.
    """
    return update.refresh_and_rank(
        GdpStore(spark, store), _read_source_files(spark, files), as_of, period
    )


def gdp_etl(
    spark: SparkSession, files: str, store: str, *, from_stage: bool = False
) -> DataFrame:
    """Extract, transform and load the latest saved GDP and region pages.

    With --from-stage, restart at the transform step using the rows staged by the previous run.
    """
    return etl.run(GdpStore(spark, store), _read_source_files(spark, files), from_stage)


def gdp_load_extracts(spark: SparkSession, files: str, store: str) -> DataFrame:
    """Transform and load each dataset's latest column-oriented extract, without parsing pages."""
    return etl.load_extracts(GdpStore(spark, store), _read_source_files(spark, files))


def gdp_sql(
    spark: SparkSession, store: str, script: str, *, bind: Sequence[str] = ()
) -> DataFrame:
    """Run SQL over a store's gdp_current, gdp_past, region_members, run_log and gdp_quarantine.

    SCRIPT is a file path or a built-in report: region_top5_average or economies_over_100. --bind
    takes name=value pairs.
    """
    is_report = script in get_args(SqlReport)
    sql_text = (
        get_report_sql(script)
        if is_report
        else Path(script).read_text(encoding="utf-8")
    )
    return query_store(
        _load_gdp_store(spark, store),
        sql_text,
        dict(pair.split("=", 1) for pair in bind),
    )


def gdp_compact(spark: SparkSession, store: str) -> DataFrame:
    """Compact every table in a store so that reads no longer depend on earlier writes."""
    gdp_store = _load_gdp_store(spark, store)
    gdp_store.compact()
    return gdp_store.current.read()


def gdp_archive(spark: SparkSession, store: str, *, as_of: date) -> DataFrame:
    """Archive the values of stale datasets to the history table. Run this before gdp-refresh."""
    gdp_store = GdpStore(spark, store)
    return history.archive_stale(
        gdp_store.history, gdp_store.current.read(), gdp_store.log.read(), as_of
    )


def gdp_refresh(
    spark: SparkSession, files: str, store: str, *, as_of: date
) -> DataFrame:
    """Reload the datasets whose last load is more than five months old."""
    return etl.refresh(GdpStore(spark, store), _read_source_files(spark, files), as_of)


def gdp_period(
    spark: SparkSession, files: str, store: str, *, period: str = ""
) -> DataFrame:
    """Return GDP for yyyy, yyyy-1, yyyy-2 or, by default, the current period.

    A missing year is backfilled from API responses.
    """
    gdp_store = GdpStore(spark, store)
    source_files_df = _read_source_files(spark, files)
    return history.get_or_backfill_period(
        gdp_store.history, gdp_store.current.read(), source_files_df, period
    )


def gdp_show(
    spark: SparkSession,
    store: str,
    report: StoredReport,
    *,
    threshold: float = reports.LARGE_ECONOMY_THRESHOLD,
    top: int = reports.REGION_TOP_N,
) -> DataFrame:
    """Run a read-only report on a GDP store.

    --threshold is the minimum GDP of a large economy, in billions. --top is the number of top
    economies to include per region.
    """
    gdp_store = _load_gdp_store(spark, store)
    current_df = gdp_store.current.read()
    regions_df = gdp_store.regions.read()
    builders = {
        "large-economies": lambda: reports.large_economies(current_df, threshold),
        "region-leaders": lambda: reports.region_leaders(current_df, regions_df, top),
        "region-averages": lambda: reports.region_averages(current_df, regions_df, top),
        "region-members": lambda: reports.build_member_lists(current_df, regions_df),
        "unmatched-names": lambda: reports.unmatched_names(current_df, regions_df),
        "periods": lambda: history.build_period_catalog(gdp_store.history.read()),
        "release-changes": lambda: history.release_changes(
            current_df, gdp_store.history.read()
        ),
        "quarantine": gdp_store.quarantine.read,
        "restart-points": lambda: restart_points(gdp_store.log.read()),
        "step-durations": lambda: step_durations(gdp_store.log.read()),
    }
    return builders[report]()


def gdp_report(spark: SparkSession, files: str) -> DataFrame:
    """Rank large economies and regions directly from the latest saved pages."""
    return etl.build_report_from_pages(_read_source_files(spark, files))


def gdp_api_report(spark: SparkSession, files: str, *, year: int) -> DataFrame:
    """Report each country's GDP for a year from saved API responses."""
    return api.build_year_report(_read_source_files(spark, files), year)


def log_status(spark: SparkSession, logs: str, *, as_of: date) -> DataFrame:
    """Report each dataset's freshness and restart point from log files named like 17.log."""
    log_df = read_log_files(spark, logs)
    return compute_freshness(log_df, as_of).join(restart_points(log_df), "dataset_id")


def _load_gdp_store(spark: SparkSession, folder: str) -> GdpStore:
    store = GdpStore(spark, folder)
    if not store.current.exists():
        raise FileNotFoundError(f"Nothing has been loaded into {folder}")
    return store


def _read_source_files(spark: SparkSession, path: str) -> DataFrame:
    return read_with_table_schema(spark, path, "gdp_source_files")
