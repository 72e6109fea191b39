"""Transformations on products, suppliers and order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    when,
)

from tallymill.functions.numbers import finite
from tallymill.operators.joins import broadcast_if_small, with_any_all_flags, semi_join
from tallymill.operators.ranking import with_row_number


def summarize_prices(
    parts: DataFrame, lines: DataFrame, min_size: int, max_size: int
) -> DataFrame:
    """Compute the count, price statistics and total ordered quantity of products in a size range."""
    price = finite(col("p_retailprice"))
    quantity_by_part = lines.groupBy(col("l_partkey").alias("p_partkey")).agg(
        F.sum(finite(col("l_quantity"))).alias("quantity")
    )
    return (
        parts.filter(col("p_size").between(min_size, max_size))
        .join(quantity_by_part, "p_partkey", "left")
        .agg(
            count("*").alias("products"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            avg(price).alias("avg_price"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def build_price_list(parts: DataFrame) -> DataFrame:
    """Number all products by brand, then by descending price with null prices last."""
    entries = parts.select("p_brand", "p_partkey", "p_name", "p_retailprice")
    order_by = [
        asc_nulls_first("p_brand"),
        desc_nulls_last("p_retailprice"),
        "p_partkey",
    ]
    return with_row_number(entries, order_by, "list_no")


def find_suppliers_below_price(
    suppliers: DataFrame, lines: DataFrame, parts: DataFrame, price_limit: float
) -> DataFrame:
    """Return suppliers that have supplied at least one product priced below ``price_limit``."""
    cheap_parts = parts.filter(col("p_retailprice") < price_limit)
    cheap_part_keys = broadcast_if_small(
        cheap_parts.select(col("p_partkey").alias("l_partkey"))
    )
    part_suppliers = lines.select("l_partkey", "l_suppkey").distinct()
    part_suppliers = part_suppliers.join(cheap_part_keys, "l_partkey", "left_semi")
    supplier_keys = part_suppliers.withColumnRenamed("l_suppkey", "s_suppkey")
    supplier_names = suppliers.select("s_suppkey", "s_name")
    return semi_join(supplier_names, supplier_keys, ["s_suppkey"], is_unique=True)


def flag_ordered_in_quantity(
    parts: DataFrame, lines: DataFrame, quantity: float
) -> DataFrame:
    """Add flags for whether each product matches any or all order lines with the given quantity."""
    ordered_part_keys = lines.filter(col("l_quantity") == quantity).select("l_partkey")
    return with_any_all_flags(
        parts.select("p_partkey", "p_name"), "p_partkey", ordered_part_keys
    )


def label_order_lines(lines: DataFrame, threshold: int) -> DataFrame:
    """Return each order line's quantity label and gross price. Missing tax is treated as zero."""
    quantity = finite(col("l_quantity"))
    label = (
        when(quantity > threshold, f"The quantity is greater than {threshold}")
        .when(quantity == threshold, f"The quantity is {threshold}")
        .otherwise(f"The quantity is under {threshold}")
    )
    gross_price = finite(col("l_extendedprice")) * (
        1 + coalesce(finite(col("l_tax")), lit(0.0))
    )
    return lines.select(
        "l_orderkey",
        "l_linenumber",
        label.alias("quantity_text"),
        gross_price.alias("gross_price"),
    )
