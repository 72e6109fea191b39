"""Commands for listing and running the built-in queries."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from tallymill.registry import discover_queries
from tallymill.sources.tables import create_local_table


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a built-in query, such as trip_totals, against a data directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data)


def list_queries(spark: SparkSession) -> DataFrame:
    """List the built-in queries and what each one returns."""
    queries = discover_queries().items()
    rows = (
        (name, inspect.getdoc(query_fn).splitlines()[0]) for name, query_fn in queries
    )
    return create_local_table(spark, rows, "name string, result string")
