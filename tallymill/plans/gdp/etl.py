"""ETL pipeline that loads saved pages into the GDP and region tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tallymill.operators.joins import lookup_join, anti_join
from tallymill.plans.gdp import cleaning, pages, reports
from tallymill.plans.gdp.extracts import clean_extracts
from tallymill.plans.gdp.saved_files import (
    GDP_PAGE,
    REGION_PAGE,
    STAGED_JSON,
    get_latest_downloads,
    get_latest_files,
)
from tallymill.plans.gdp.store import GdpStore
from tallymill.plans.runlog.analysis import compute_freshness
from tallymill.plans.runlog.lines import EXTRACT, LOAD, TRANSFORM
from tallymill.plans.runlog.writer import RunLogger
from tallymill.session import BackgroundExecutor
from tallymill.sources.scratch import materialize
from tallymill.sources.stored import StoredTable

# Note set on the staging table when it holds only a subset of the datasets.
_PARTIAL_STAGE_MARKER = "partial"


def extract(
    store: GdpStore, files: DataFrame, skipped: DataFrame | None = None
) -> None:
    """Stage the raw table from each dataset's latest GDP page as JSON Lines.

    Pages for the datasets in ``skipped`` are not parsed. In that case the staging table is marked
    as partial, so loading it leaves the other datasets unchanged.
    """
    rows = pages.parse_gdp_table(get_latest_downloads(files, GDP_PAGE, skipped))
    store.stage.replace(rows, note="" if skipped is None else _PARTIAL_STAGE_MARKER)


def transform(store: GdpStore) -> DataFrame:
    """Clean the staged rows, quarantine rejected ones and return the rest. Reads no pages."""
    raw_rows = store.stage.read().select(
        "dataset_id", "row_idx", "file_id", "country", "imf_forecast"
    )
    cleaned = materialize(cleaning.clean_rows(raw_rows))
    _write_staged_rows(store, store.quarantine, cleaning.filter_rejected(cleaned))
    return cleaning.filter_accepted(cleaned)


def load_missing_regions(store: GdpStore, files: DataFrame) -> None:
    """Load the latest region page for each dataset that has no regions yet."""
    store.regions.append(_parse_missing_regions(store, files))


def run(store: GdpStore, files: DataFrame, from_stage: bool = False) -> DataFrame:
    """Run and log the extract, transform and load steps, and return the updated GDP table.

    ``from_stage`` skips extraction, to resume an interrupted run or apply new cleaning logic.
    The staged rows overwrite the whole table, unless a refresh staged only some datasets. Region
    pages are parsed concurrently with extract and transform, and written during load.
    """
    if from_stage and not store.stage.exists():
        raise FileNotFoundError(f"Nothing has been staged in {store.stage.folder}")
    datasets = store.stage.read() if from_stage else _get_datasets_with_gdp_page(files)
    with RunLogger(store.log, datasets) as logger, BackgroundExecutor(
        files.sparkSession
    ) as region_executor:
        region_executor.start(lambda: materialize(_parse_missing_regions(store, files)))
        if not from_stage:
            logger.begin(EXTRACT)
            extract(store, files)
        logger.begin(TRANSFORM)
        valid_rows = transform(store)
        logger.begin(LOAD)
        region_executor.start(store.regions.append, region_executor.wait())
        loaded = _write_staged_rows(store, store.current, valid_rows)
        region_executor.wait()
        logger.finish(succeeded=loaded)
    return store.current.read()


def load_extracts(store: GdpStore, files: DataFrame) -> DataFrame:
    """Transform and load each dataset's latest staged extract, and return the GDP table.

    A dataset whose extract has at least one valid row is fully replaced, regardless of freshness.
    All other datasets are unchanged. No pages are read.
    """
    extracts = files.filter((col("file_kind") == STAGED_JSON) & isnotnull("body"))
    with RunLogger(store.log, extracts) as logger:
        logger.begin(TRANSFORM)
        cleaned = materialize(clean_extracts(get_latest_files(extracts)))
        store.quarantine.upsert(cleaning.filter_rejected(cleaned))
        logger.begin(LOAD)
        logger.finish(succeeded=store.current.upsert(cleaning.filter_accepted(cleaned)))
    return store.current.read()


def refresh(store: GdpStore, files: DataFrame, as_of: date) -> DataFrame:
    """Run ``reload_stale`` and return the GDP table with an ``origin`` column.

    ``origin`` is ``fresh``, ``reloaded``, or ``stale_kept`` for a stale dataset with no new rows.
    """
    origins = reload_stale(store, files, as_of)
    with_origin = lookup_join(
        store.current.read().drop("file_id"), origins, ["dataset_id"], "left"
    )
    return with_origin.fillna({"origin": "stale_kept"})


def reload_stale(store: GdpStore, files: DataFrame, as_of: date) -> DataFrame:
    """Reload stale datasets and return all up-to-date ones, marked ``fresh`` or ``reloaded``.

    A stale dataset whose latest page has no valid rows keeps its existing rows and stays stale.
    New rows are committed in a single write before success is logged, so rerunning after an
    interruption completes the remaining work.
    """
    fresh = materialize(
        compute_freshness(store.log.read(), as_of)
        .filter("is_fresh")
        .select("dataset_id")
    )
    stale = anti_join(
        _get_datasets_with_gdp_page(files), fresh, ["dataset_id"], is_unique=True
    )
    with RunLogger(store.log, stale, as_of) as logger:
        logger.begin(EXTRACT)
        extract(store, files, skipped=fresh)
        logger.begin(TRANSFORM)
        valid_rows = transform(store)
        logger.begin(LOAD)
        loaded = store.current.upsert(valid_rows)
        logger.finish(succeeded=loaded)
    reloaded = loaded.select("dataset_id", lit("reloaded")).distinct()
    return fresh.withColumn("origin", lit("fresh")).union(reloaded)


def build_report_from_pages(files: DataFrame) -> DataFrame:
    """Build the country and region rankings from the latest pages, without using stored tables."""
    raw_rows = pages.parse_gdp_table(get_latest_downloads(files, GDP_PAGE))
    economies = cleaning.filter_accepted(cleaning.clean_rows(raw_rows))
    economies = materialize(
        economies.select("dataset_id", "row_idx", "country", reports.GDP_COLUMN)
    )
    members = pages.parse_region_members(get_latest_downloads(files, REGION_PAGE))
    return reports.build_combined_report(economies, members)


def _write_staged_rows(
    store: GdpStore, table: StoredTable, rows: DataFrame
) -> DataFrame:
    return (
        table.upsert(rows)
        if store.stage.note() == _PARTIAL_STAGE_MARKER
        else table.replace(rows)
    )


def _parse_missing_regions(store: GdpStore, files: DataFrame) -> DataFrame:
    region_pages = get_latest_downloads(
        files, REGION_PAGE, skipped=store.regions.read()
    )
    return pages.parse_region_members(region_pages)


def _get_datasets_with_gdp_page(files: DataFrame) -> DataFrame:
    return files.filter(col("file_kind") == GDP_PAGE).select("dataset_id").distinct()
