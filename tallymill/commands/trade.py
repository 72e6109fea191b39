"""Commands for loading, validating, modifying and querying the tables in a data directory."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.constraints import check_constraints
from tallymill.plans.trade.database import (
    TABLES,
    CustomerTable,
    describe_database,
    load_database,
)
from tallymill.plans.trade.product_tables import (
    count_foreign_key_violations,
    load_products,
)
from tallymill.plans.trade.request_files import read_changes, read_rules
from tallymill.sources.catalog import (
    create_database,
    register_parquet_views,
    run_script,
)
from tallymill.sources.tables import read_table


def trade_load(
    spark: SparkSession, data: str, database: str, location: str
) -> DataFrame:
    """Recreate and load the customer, supplier and order tables in a database."""
    create_database(spark, database, location)
    load_database(
        spark, database, {name: read_table(spark, data, name) for name in TABLES}
    )
    return describe_database(spark, database)


def trade_load_products(
    spark: SparkSession, data: str, database: str, location: str
) -> DataFrame:
    """Recreate and load the product and order-line tables, then validate their foreign keys."""
    create_database(spark, database, location)
    load_products(
        database, read_table(spark, data, "part"), read_table(spark, data, "lineitem")
    )
    return count_foreign_key_violations(database, read_table(spark, data, "orders"))


def check(spark: SparkSession, data: str, rules: Path) -> DataFrame:
    """Count the rows in a data directory's tables that violate the constraints in a TOML file."""
    return check_constraints(register_parquet_views(spark, data), read_rules(rules))


def change_customers(
    spark: SparkSession, data: str, store: str, changes: Path
) -> DataFrame:
    """Atomically apply the inserts, updates and deletes in a TOML file to the customer table.

    A new STORE is initialised from the customers in the data directory. Inserts may select from
    any table in that directory.
    """
    tables = register_parquet_views(spark, data)
    change_batch = read_changes(spark, changes)
    customer_table = CustomerTable(spark, store)
    if not customer_table.rows.exists():
        customer_table.rows.replace(tables["trade_customers"])
    return customer_table.apply(change_batch)


def sql(
    spark: SparkSession, data: str, script: Path, *, bind: Sequence[str] = ()
) -> DataFrame:
    """Run a SQL script against the tables in a data directory. --bind takes name=value pairs."""
    register_parquet_views(spark, data)
    bind_params = dict(pair.split("=", 1) for pair in bind)
    return run_script(spark, script.read_text(encoding="utf-8"), bind_params)
