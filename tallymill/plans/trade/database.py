"""Load the trade database and apply mutations to its customer table."""

from collections.abc import Iterable, Mapping
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.functions.identifiers import quote_identifier
from tallymill.operators.constraints import (
    ForeignKey,
    NotNull,
    PrimaryKey,
    enforce_constraints,
)
from tallymill.operators.mutations import Mutation, apply_mutations
from tallymill.operators.profiling import summarize_columns
from tallymill.sources.catalog import list_tables, run_script
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import SCHEMAS, create_local_table

PRIMARY_KEYS = (
    PrimaryKey("trade_customers", "customer_id"),
    PrimaryKey("trade_suppliers", "supplier_id"),
    PrimaryKey("trade_orders", "order_id"),
)
TABLES = tuple(constraint.table for constraint in PRIMARY_KEYS)

# Violations of these constraints are reported but do not fail the load.
ADVISORY_RULES = (
    NotNull("trade_customers", "customer_name"),
    NotNull("trade_customers", "address"),
    NotNull("trade_customers", "city"),
    NotNull("trade_customers", "postal_code"),
    NotNull("trade_customers", "country"),
    ForeignKey("trade_orders", "customer_id", "trade_customers", "customer_id"),
)


def load_database(
    spark: SparkSession, database: str, sources: Mapping[str, DataFrame]
) -> None:
    """Drop and recreate ``TABLES`` in the database, then load each from its source.

    A null or duplicate primary key raises ``ConstraintError`` before any table is dropped.
    """
    enforce_constraints(sources, PRIMARY_KEYS)
    script = (
        files(__package__).joinpath("create_tables.sql").read_text(encoding="utf-8")
    )
    run_script(spark, script, {"database": quote_identifier(database)})
    for name in TABLES:
        qualified_name = f"{quote_identifier(database)}.{name}"
        sources[name].select(*spark.table(qualified_name).columns).write.insertInto(
            qualified_name
        )


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Profile every column of every table in the database, including row and non-null counts."""
    summaries = (
        summarize_columns(
            spark.table(f"{quote_identifier(database)}.{quote_identifier(name)}")
        ).select(lit(name).alias("table_name"), "*")
        for name in list_tables(spark, database)
    )
    return reduce(DataFrame.union, summaries)


class CustomerTable:
    """A persisted customer table whose generated IDs are never reused."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.rows = StoredTable(spark, f"{base_dir}/rows", SCHEMAS["trade_customers"])
        self._last_id = StoredTable(spark, f"{base_dir}/last_id", "customer_id bigint")

    def apply(self, mutations: Iterable[Mutation]) -> DataFrame:
        """Apply a batch of mutations atomically and in order, and return the updated table.

        The batch takes a single pass over the table. IDs are reserved before the rows are written,
        so a failed batch leaves a gap, as with a database sequence.
        """
        customers = self.rows.read()
        used_ids = customers.select("customer_id").union(self._last_id.read())
        last_id = used_ids.agg(F.max("customer_id")).first()[0] or 0
        updated, last_id = apply_mutations(customers, mutations, "customer_id", last_id)
        self._last_id.replace(
            create_local_table(self.rows.spark, [(last_id,)], self._last_id.schema)
        )
        return self.rows.replace(updated)
