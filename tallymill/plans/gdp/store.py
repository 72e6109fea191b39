"""Table definitions for the GDP jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymill.plans.gdp.cleaning import get_quarantine_table
from tallymill.plans.gdp.pages import PAGE_COLUMNS
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import SCHEMAS, get_table_path

HISTORY_KEY = ["dataset_id", "country", "period_key"]

# ``file_id`` identifies the row's source page or extract; it is null for imported rows.
_LINEAGE_SCHEMA = "dataset_id bigint, row_idx int, file_id bigint"
_STAGE_SCHEMA = ", ".join(
    [_LINEAGE_SCHEMA, *(f"{name} string" for name in PAGE_COLUMNS)]
)
_CURRENT_SCHEMA = f"{_LINEAGE_SCHEMA}, country string, gdp_usd_billion double"


class GdpStore:
    """All tables persisted by the GDP jobs, under one root directory.

    If ``start_from`` is given, the current, history, region and log tables in that data directory
    seed the store. They are read in place, and the store persists only the changes.
    """

    def __init__(
        self, spark: SparkSession, root_dir: str, start_from: str | None = None
    ):
        def build_table(
            name: str, source_table: str, schema: str = "", key: Sequence[str] = ()
        ) -> StoredTable:
            seed_path = start_from and get_table_path(start_from, source_table)
            schema = schema or SCHEMAS[source_table]
            return StoredTable(
                spark, f"{root_dir}/{name}", schema, key, start_from=seed_path
            )

        self.stage = StoredTable(
            spark, f"{root_dir}/stage", _STAGE_SCHEMA, file_format="json"
        )
        self.quarantine = get_quarantine_table(spark, f"{root_dir}/quarantine")
        self.current = build_table(
            "current", "gdp_current", _CURRENT_SCHEMA, key=["dataset_id"]
        )
        self.history = build_table("history", "gdp_past", key=HISTORY_KEY)
        self.regions = build_table("regions", "region_members")
        self.log = build_table("log", "run_log")

    def tables(self) -> dict[str, StoredTable]:
        """Return the output tables, keyed by SQL view name."""
        return {
            "gdp_current": self.current,
            "gdp_past": self.history,
            "region_members": self.regions,
            "run_log": self.log,
            "gdp_quarantine": self.quarantine,
        }

    def compact(self) -> None:
        """Rewrite each output table in full, so the store no longer depends on its seed data."""
        for table in self.tables().values():
            table.compact()
