"""Customer filters, listings and aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat,
    count,
    desc,
    isnotnull,
    lit,
)

from tallymill.functions.text import ascii_ilike
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import with_row_number, with_group_row_number


def filter_by_city(customers: DataFrame, city: str) -> DataFrame:
    """Filter customers by city, using a bound parameter to prevent SQL injection."""
    query = "SELECT * FROM {customers} WHERE city = :city"
    return customers.sparkSession.sql(query, args={"city": city}, customers=customers)


def create_city_view(customers: DataFrame, city: str, view_name: str) -> DataFrame:
    """Register a city's customers as a temporary view and return it as a DataFrame."""
    filter_by_city(customers, city).createOrReplaceTempView(view_name)
    return customers.sparkSession.table(view_name)


def filter_by_name_pattern(customers: DataFrame, pattern: str) -> DataFrame:
    """Return customers whose name or contact name matches a ``LIKE`` pattern, ignoring ASCII case."""
    name_matches, contact_matches = (
        ascii_ilike(col(column), pattern)
        for column in ("customer_name", "contact_name")
    )
    return customers.filter(name_matches | contact_matches)


def business_partners(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Union customers and suppliers. A company that is both appears once per ``role``."""

    def to_partner_schema(companies: DataFrame, role: str) -> DataFrame:
        return companies.select(
            lit(role).alias("role"),
            col(f"{role}_id").alias("partner_id"),
            col(f"{role}_name").alias("partner_name"),
            "city",
            "country",
        )

    return to_partner_schema(customers, "customer").union(
        to_partner_schema(suppliers, "supplier")
    )


def get_distinct_locations(partners: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Return the distinct (city, country) pairs of business partners in the given countries."""
    return (
        partners.filter(col("country").isin(*countries))
        .select("city", "country")
        .distinct()
    )


def build_mailing_list(customers: DataFrame) -> DataFrame:
    """Number customers by city, falling back to country. Incomplete addresses are null."""
    entries = customers.select(
        "customer_id",
        "customer_name",
        concat("address", "postal_code", "city", "country").alias("full_address"),
        coalesce("city", "country").alias("place"),
    )
    return with_row_number(entries, ["place", "customer_id"], "list_no").drop("place")


def build_city_list(
    customers: DataFrame, suppliers: DataFrame, collation: str = "en_USA"
) -> DataFrame:
    """Return the distinct customer and supplier cities, numbered in collation order."""
    cities = customers.select("city").union(suppliers.select("city")).distinct()
    numbered = with_row_number(cities, [collate("city", collation), "city"], "list_no")
    return numbered.select("list_no", "city")


def rank_countries(customers: DataFrame, more_than: int) -> DataFrame:
    """Rank countries by customer count, keeping those whose count exceeds ``more_than``."""
    counts = customers.groupBy("country").agg(count("*").alias("customers"))
    above_threshold = counts.filter(col("customers") > more_than)
    ranked = with_row_number(above_threshold, [desc("customers"), "country"], "rank_no")
    return ranked.select(col("rank_no").cast("int"), "country", "customers")


def count_city_peers(customers: DataFrame) -> DataFrame:
    """Return customers who share a city, with their peer count and row number within the city.

    Two customers are peers if and only if they have the same city. Listing every pair would be
    quadratic in the size of the largest city; use ``find_customer_peers`` for a single customer.
    """
    with_city = customers.filter(isnotnull("city")).select(
        "city", "customer_id", "customer_name"
    )
    ranked = with_group_row_number(with_city, ["city"], ["customer_id"])
    peer_counts = with_city.groupBy("city").agg((count("*") - 1).alias("n_peers"))
    peers = lookup_join(ranked, peer_counts.filter(col("n_peers") > 0), ["city"])
    return peers.select(
        *with_city.columns, "n_peers", col("rank_no").alias("place_in_city")
    )


def find_customer_peers(customers: DataFrame, customer_id: int) -> DataFrame:
    """Return the other customers in the same city as the given customer."""
    is_target = col("customer_id") == customer_id
    target_city = customers.filter(is_target).select("city")
    return (
        customers.filter(~is_target)
        .join(target_city, "city", "left_semi")
        .select(*customers.columns)
    )
