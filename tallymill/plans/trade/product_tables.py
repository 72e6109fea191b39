"""Load products and order lines into the trade database and check their foreign keys."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit

from tallymill.functions.identifiers import quote_identifier
from tallymill.functions.numbers import finite
from tallymill.operators.constraints import (
    ForeignKey,
    PrimaryKey,
    check_constraints,
    enforce_constraints,
)
from tallymill.operators.joins import broadcast_if_small, lookup_join
from tallymill.operators.ranking import with_row_number
from tallymill.sources.catalog import run_script

PRODUCTS = "trade_products"
ORDER_LINES = "trade_order_lines"
DEFAULT_PRICE = 0.0

# Broadcast threshold for missing order IDs; the resulting hash table is several times larger.
MAX_MISSING_ORDER_BYTES = 4 * 1024 * 1024

FOREIGN_KEYS = (
    ForeignKey(ORDER_LINES, "product_id", PRODUCTS, "product_id"),
    ForeignKey(ORDER_LINES, "order_id", "orders", "o_orderkey"),
)


def load_products(database: str, parts: DataFrame, line_items: DataFrame) -> None:
    """Recreate and load the product and order line tables, leaving other tables unchanged.

    A null or duplicate product key raises ``ConstraintError`` before any table is dropped. Order
    lines get sequential IDs starting at 1 and are written even if they violate a foreign key.
    """
    products = parts.select(
        col("p_partkey").alias("product_id"),
        "p_name",
        coalesce(finite(col("p_retailprice")), lit(DEFAULT_PRICE)),
    )
    enforce_constraints({PRODUCTS: products}, [PrimaryKey(PRODUCTS, "product_id")])
    quantity = finite(col("l_quantity")).alias("quantity")
    lines = line_items.select("l_orderkey", "l_partkey", quantity)
    lines = with_row_number(lines, [], "order_line_id").select(
        "order_line_id", *lines.columns
    )
    script = (
        files(__package__)
        .joinpath("create_product_tables.sql")
        .read_text(encoding="utf-8")
    )
    run_script(parts.sparkSession, script, {"database": quote_identifier(database)})
    products.write.insertInto(f"{quote_identifier(database)}.{PRODUCTS}")
    lines.write.insertInto(f"{quote_identifier(database)}.{ORDER_LINES}")


def count_foreign_key_violations(database: str, orders: DataFrame) -> DataFrame:
    """Count the stored order lines that violate each constraint in ``FOREIGN_KEYS``."""
    return check_constraints(
        {"orders": orders, **_read_product_tables(orders.sparkSession, database)},
        FOREIGN_KEYS,
    )


def flag_orphaned_order_lines(database: str, orders: DataFrame) -> DataFrame:
    """Join stored order lines to products and add ``product_missing`` and ``order_missing`` flags."""
    products, lines = _read_product_tables(orders.sparkSession, database).values()
    missing_ids = broadcast_if_small(
        _find_missing_order_ids(lines, orders), MAX_MISSING_ORDER_BYTES
    )
    # Join products last to avoid shuffling product names with the order lines.
    flagged = lookup_join(
        lines, missing_ids.withColumn("lacks_order", lit(True)), ["order_id"], "left"
    )
    enriched = flagged.join(
        products.withColumn("has_product", lit(True)), "product_id", "left"
    )
    return enriched.select(
        *lines.columns,
        "product_name",
        "price",
        (isnotnull("product_id") & isnull("has_product")).alias("product_missing"),
        isnotnull("lacks_order").alias("order_missing"),
    )


def _find_missing_order_ids(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return distinct ``order_id`` values in ``lines`` with no matching order. Null never matches."""
    referenced_ids = lines.select("order_id", lit(False).alias("is_known"))
    known_ids = orders.select("o_orderkey", lit(True)).filter(isnotnull("o_orderkey"))
    all_ids = (
        referenced_ids.union(known_ids)
        .groupBy("order_id")
        .agg(bool_or("is_known").alias("is_known"))
    )
    return all_ids.filter(~col("is_known")).select("order_id")


def _read_product_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {
        name: spark.table(f"{quote_identifier(database)}.{name}")
        for name in (PRODUCTS, ORDER_LINES)
    }
