"""SQL access to a GDP store: user-supplied scripts and two bundled SQL reports."""

from collections.abc import Mapping
from importlib.resources import files
from typing import Any, Literal

from pyspark.sql import DataFrame

from tallymill.plans.gdp.store import GdpStore
from tallymill.sources.catalog import run_script

SqlReport = Literal["region_top5_average", "economies_over_100"]


def get_report_sql(report: SqlReport) -> str:
    """Return the SQL text of a bundled report."""
    return files(__package__).joinpath(f"{report}.sql").read_text(encoding="utf-8")


def query_store(
    store: GdpStore, script: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL script against the current state of the store's tables.

    The tables are registered as the read-only temp views ``gdp_current``, ``gdp_past``,
    ``region_members``, ``run_log`` and ``gdp_quarantine``. A table that was never written is empty.
    """
    for name, table in store.tables().items():
        table.read().createOrReplaceTempView(name)
    return run_script(store.current.spark, script, args)
