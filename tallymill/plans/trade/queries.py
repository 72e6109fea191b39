"""Entry points for the trade reports and jobs, which read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.constraints import PrimaryKey, check_constraints
from tallymill.operators.mutations import Delete, Insert, Update
from tallymill.plans.trade import customers, database, orders, product_tables, products
from tallymill.sources.catalog import run_script, save_table, create_scratch_database
from tallymill.sources.scratch import make_scratch_path
from tallymill.sources.tables import create_local_table, read_table

CUSTOMER_SEARCH_SQL = """
/* Customers in the home markets whom a letter can reach;
   those in Lunmere are visited in person. */
SELECT customer_id, customer_name, address, city, country
FROM searched_customers
WHERE left(customer_name, 1) IN ('L', 'l', 'R', 'r', 'W', 'w')  -- Ignores ASCII case only.
  AND country IN ('Veldoria', 'Ostrevia', 'Quelmark')
  AND NOT city = 'Lunmere'
  AND address IS NOT NULL;
"""


def trade_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trade database and return a profile of the loaded columns.

    Returns one row per table and column, with its type, ``n_rows`` and ``non_null`` count, for
    reconciliation against the source. A null or duplicate primary key fails the load.
    """
    database_name = create_scratch_database(spark, "trade")
    sources = {table: read_table(spark, data_dir, table) for table in database.TABLES}
    database.load_database(spark, database_name, sources)
    return database.describe_database(spark, database_name)


def trade_product_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products and order lines into a database and return the stored order lines.

    Each line has a generated ``order_line_id`` and its product's name and price; a missing source
    price defaults to 0. ``product_missing`` and ``order_missing`` flag foreign key violations.
    """
    database_name = create_scratch_database(spark, "trade")
    parts, line_items = (
        read_table(spark, data_dir, table) for table in ("part", "lineitem")
    )
    product_tables.load_products(database_name, parts, line_items)
    return product_tables.flag_orphaned_order_lines(
        database_name, read_table(spark, data_dir, "orders")
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each constraint declared on the customer, order and tweet tables.

    Parquet does not enforce keys, so they are validated here. Returns one row per constraint, even
    if it passes: ``table_name``, ``column_name``, ``rule_kind``, ``n_rows``, ``n_broken``.
    """
    primary_keys = {
        "trade_customers": "customer_id",
        "trade_orders": "order_id",
        "tweets": "tweet_id",
    }
    constraints = [
        *(PrimaryKey(*key) for key in primary_keys.items()),
        *database.ADVISORY_RULES,
    ]
    return check_constraints(
        {name: read_table(spark, data_dir, name) for name in primary_keys}, constraints
    )


def customer_maintenance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a batch of mutations to a stored copy of the customer table and return the result.

    Inserts a customer, renames a city, deletes one country's customers and inserts all suppliers,
    in order and atomically. New customers get consecutive IDs after the highest ID ever used.
    """
    table = database.CustomerTable(spark, make_scratch_path(spark, "customers"))
    table.rows.replace(_read_customers(spark, data_dir))
    new_customer = create_local_table(
        spark,
        [("Vessel Goods", "Lunmere", "Veldoria")],
        "customer_name string, city string, country string",
    )
    suppliers = _read_suppliers(spark, data_dir).select(
        "supplier_id", col("supplier_name").alias("customer_name"), "city", "country"
    )
    mutations = [
        Insert(new_customer),
        Update(
            col("city") == "Lunmere",
            {"contact_name": "Desk North", "city": "New Lunmere"},
        ),
        Delete(col("country") == "Quelmark"),
        Insert(suppliers, order=["supplier_id"]),
    ]
    return table.apply(mutations)


def customer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``CUSTOMER_SEARCH_SQL`` and return the matching customers."""
    _read_customers(spark, data_dir).createOrReplaceTempView("searched_customers")
    return run_script(spark, CUSTOMER_SEARCH_SQL)


def customers_named_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose name or contact name has B as its first letter and L as its third."""
    return customers.filter_by_name_pattern(_read_customers(spark, data_dir), "b_l%")


def business_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all customers and suppliers."""
    return customers.business_partners(
        _read_customers(spark, data_dir), _read_suppliers(spark, data_dir)
    )


def home_market_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer and supplier locations in Veldoria and Ostrevia."""
    return customers.get_distinct_locations(
        business_partners(spark, data_dir), ["Veldoria", "Ostrevia"]
    )


def customer_city_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in Lunmere via the temporary view ``lunmere_customers``."""
    return customers.create_city_view(
        _read_customers(spark, data_dir), "Lunmere", "lunmere_customers"
    )


def customer_country_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the customers in Veldoria into a new table and read it back.

    Nulls, empty strings and leading zeros are preserved, and the source is not modified.
    """
    table = f"{create_scratch_database(spark, 'trade')}.veldoria_customers"
    return save_table(
        _read_customers(spark, data_dir).filter(col("country") == "Veldoria"), table
    )


def customer_address_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered mailing list of all customers.

    ``list_no`` is ordered by city, falling back to country. ``full_address`` is null if any of its
    four components is null, so mail is never sent to an incomplete address.
    """
    return customers.build_mailing_list(_read_customers(spark, data_dir))


def customer_city_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who share a city with other customers, along with their peer count.

    The result has one row per customer, with ``n_peers`` and ``place_in_city``. This identifies
    the peers without materializing every pair.
    """
    return customers.count_city_peers(_read_customers(spark, data_dir))


def trade_cities_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer and supplier cities, numbered using US English collation.

    By code point, ``Åba`` would follow ``Zug``; here its ``list_no`` falls between ``Aba`` and
    ``Ada``. Names that differ in case or accents remain distinct, and null sorts first.
    """
    return customers.build_city_list(
        _read_customers(spark, data_dir), _read_suppliers(spark, data_dir)
    )


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries with more than five customers by customer count.

    Columns: ``rank_no``, ``country``, ``customers``. Customers with a null country form a separate
    group.
    """
    return customers.rank_countries(_read_customers(spark, data_dir), more_than=5)


def customer_orders_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of customers and orders.

    ``match_kind`` is ``both``, ``customer_only`` for a customer with no orders, or
    ``order_only`` for an order whose ``customer_id`` is null or unmatched.
    """
    return orders.join_customer_orders(
        *_read_customers_and_orders(spark, data_dir), "full"
    )


def customer_orders_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a matching customer, with the customer's name (inner join)."""
    return orders.join_customer_orders(
        *_read_customers_and_orders(spark, data_dir), "inner"
    )


def customer_orders_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with their orders, if any (left join)."""
    return orders.join_customer_orders(
        *_read_customers_and_orders(spark, data_dir), "left"
    )


def customer_orders_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with their matching customer, if any (right join)."""
    return orders.join_customer_orders(
        *_read_customers_and_orders(spark, data_dir), "right"
    )


def orders_per_month_and_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month and shipper."""
    return orders.count_orders_by_month_and_shipper(
        read_table(spark, data_dir, "trade_orders")
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders.

    ``is_certain`` is false if any order has a null ``customer_id``, since it could be theirs.
    """
    return orders.find_customers_without_orders(
        *_read_customers_and_orders(spark, data_dir)
    )


def orders_per_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts for customer names with more than 25 orders.

    Grouping by name combines companies entered under multiple IDs. Orders whose customer is
    unmatched or has a null name are grouped under null.
    """
    return orders.count_orders_by_customer_name(
        *_read_customers_and_orders(spark, data_dir), more_than=25
    )


def product_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices and ordered quantity for products of size 10 to 20.

    Returns one row: ``products``, ``min_price``, ``max_price``, ``avg_price``, ``total_quantity``.
    Each product's price is counted once, regardless of how often it was ordered.
    """
    return products.summarize_prices(
        _read_parts(spark, data_dir), _lines(spark, data_dir), 10, 20
    )


def product_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered price list of all products."""
    return products.build_price_list(_read_parts(spark, data_dir))


def suppliers_with_cheap_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers of at least one product priced below 900.05.

    Suppliers are linked to products through order lines. Each supplier appears once, regardless
    of how many products match.
    """
    suppliers = read_table(spark, data_dir, "supplier")
    parts = _read_parts(spark, data_dir)
    return products.find_suppliers_below_price(
        suppliers, _lines(spark, data_dir), parts, 900.05
    )


def products_by_order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each product matches any or all order lines with a quantity of 10.

    ``equals_any`` and ``equals_all`` correspond to SQL's ``= ANY`` and ``= ALL``. If there are no
    such lines, ``equals_any`` is false and ``equals_all`` is true.
    """
    return products.flag_ordered_in_quantity(
        _read_parts(spark, data_dir), _lines(spark, data_dir), 10
    )


def order_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order line as above, equal to or below 30 units, and compute its gross price.

    Columns: ``l_orderkey``, ``l_linenumber``, ``quantity_text``, ``gross_price``. A missing
    quantity is labelled as under 30, and missing tax is treated as zero.
    """
    return products.label_order_lines(_lines(spark, data_dir), 30)


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_customers")


def _read_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_suppliers")


def _read_customers_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_customers(spark, data_dir), read_table(spark, data_dir, "trade_orders")


def _read_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem")
