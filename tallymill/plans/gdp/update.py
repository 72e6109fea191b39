"""End-to-end GDP job: load the required data, archive what it replaces, and build the report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.operators.joins import semi_join, anti_join
from tallymill.plans.gdp import etl, history, reports
from tallymill.plans.gdp.store import GdpStore
from tallymill.plans.runlog.analysis import find_unfinished_loads


def refresh_and_rank(
    store: GdpStore, files: DataFrame, as_of: date, period: str = ""
) -> DataFrame:
    """Run ``reports.build_combined_report`` for a past period or, by default, for ``as_of``.

    The store may start empty, but a past period covers only countries already in the store.
    After an interruption, rerunning the same call completes the remaining work.
    """
    if period:
        period_rows = history.get_or_backfill_period(
            store.history, store.current.read(), files, period
        )
        economies = period_rows.withColumn("row_idx", lit(0))
    else:
        archive_and_refresh(store, files, as_of)
        economies = store.current.read()
    etl.load_missing_regions(store, files)
    return reports.build_combined_report(economies, store.regions.read())


def archive_and_refresh(store: GdpStore, files: DataFrame, as_of: date) -> None:
    """Archive the values of stale datasets to the history table, then reload those datasets.

    A run may fail after writing new rows but before logging the load. The log then still
    attributes those rows to the old release, which they must not overwrite. A dataset with an
    unfinished load is therefore archived only if that release is missing from the history.
    """
    log = store.log.read()
    protected_history = semi_join(
        store.history.read(), find_unfinished_loads(log), ["dataset_id"]
    )
    stale_releases = history.find_stale_releases(log, as_of)
    to_archive = anti_join(
        stale_releases, protected_history, ["dataset_id", "period_key"], is_unique=True
    )
    history.archive(store.history, store.current.read(), to_archive)
    etl.reload_stale(store, files, as_of)
