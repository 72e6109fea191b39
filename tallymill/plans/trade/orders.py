"""Customer and order joins and aggregations. Orders may be heavily skewed by customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, month, when, year

from tallymill.functions.times import month_key, month_start
from tallymill.operators.joins import JoinKind, join_one_to_many, anti_join


def join_customer_orders(
    customers: DataFrame, orders: DataFrame, how: JoinKind = "full"
) -> DataFrame:
    """Join customers (left) to orders (right); ``match_kind`` shows which sides are present."""
    joined = join_one_to_many(
        customers.select("customer_id", "customer_name"),
        orders.select("customer_id", "order_id", "order_date"),
        "customer_id",
        how,
    )
    match_kind = (
        when(~col("has_parent"), "order_only")
        .when(~col("has_child"), "customer_only")
        .otherwise("both")
        .alias("match_kind")
    )
    return joined.select(
        "customer_id", "order_id", "customer_name", "order_date", match_kind
    )


def find_customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with no matching orders.

    ``is_certain`` is false if any order has a null ``customer_id``, since that order could belong
    to any customer. SQL's ``NOT IN`` would return no rows in that case.
    """
    null_key_count = orders.filter(isnull("customer_id")).agg(count("*")).scalar()
    unmatched = anti_join(customers, orders, ["customer_id"], is_unique=True)
    return unmatched.select(
        "customer_id", "customer_name", (null_key_count == 0).alias("is_certain")
    )


def count_orders_by_month_and_shipper(orders: DataFrame) -> DataFrame:
    """Count orders per month and shipper, both in total and with a non-null ``employee_id``."""
    counts = orders.groupBy(
        month_start(col("order_date")).alias("month"), "shipper_id"
    ).agg(count("*").alias("n_orders"), count("employee_id").alias("with_employee"))
    return counts.select(
        month_key(col("month")).alias("order_month"),
        year("month").alias("order_year"),
        month("month").alias("month_no"),
        "shipper_id",
        "n_orders",
        "with_employee",
    )


def count_orders_by_customer_name(
    customers: DataFrame, orders: DataFrame, more_than: int
) -> DataFrame:
    """Return order counts above ``more_than`` by customer name; unmatched orders group under null."""
    return (
        orders.groupBy("customer_id")
        .count()
        .join(customers, "customer_id", "left")
        .groupBy("customer_name")
        .agg(F.sum("count").alias("n_orders"))
        .filter(col("n_orders") > more_than)
    )
