"""Load constraints and mutations from TOML files, which can be reviewed and version-controlled."""

import tomllib
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, lit

from tallymill.operators.constraints import ForeignKey, NotNull, PrimaryKey, Constraint
from tallymill.operators.mutations import Mutation, Delete, Insert, Update


def read_rules(path: Path) -> list[Constraint]:
    """Read constraints from a TOML file with one section per table::

    [trade_orders]
    primary_key = "order_id"
    not_null = ["order_date"]
    foreign_keys = { customer_id = "trade_customers.customer_id" }
    """
    return [
        constraint
        for table, section in _load_toml(path).items()
        for constraint_type, value in section.items()
        for constraint in _parse_rules(table, constraint_type, value)
    ]


def read_changes(spark: SparkSession, path: Path) -> list[Mutation]:
    """Read mutations from a TOML file, in order. Conditions and queries use Spark SQL::

    [[change]]
    insert = { customer_name = "Vessel Goods", city = "Lunmere" }

    [[change]]
    update = { city = "New Lunmere" }
    where = "city = 'Lunmere'"

    [[change]]
    delete = "country = 'Quelmark'"

    [[change]]
    insert = "SELECT supplier_id, supplier_name AS customer_name FROM trade_suppliers"
    order = ["supplier_id"]
    """
    match _load_toml(path):
        case {"change": list(entries), **others} if not others:
            return [_change(spark, entry) for entry in entries]
    raise ValueError(f"{path} must hold [[change]] sections and nothing else")


def _load_toml(path: Path) -> dict[str, Any]:
    return tomllib.loads(path.read_text(encoding="utf-8"))


def _parse_rules(table: str, constraint_type: str, value: Any) -> list[Constraint]:
    match constraint_type, value:
        case "primary_key", str(column):
            return [PrimaryKey(table, column)]
        case "not_null", list(columns):
            return [NotNull(table, column) for column in columns]
        case "foreign_keys", dict(parents) if all(
            "." in parent for parent in parents.values()
        ):
            return [
                ForeignKey(table, key, *parents[key].rsplit(".", 1)) for key in parents
            ]
    raise ValueError(f"Not a rule of {table}: {constraint_type} = {value!r}")


def _change(spark: SparkSession, entry: dict[str, Any]) -> Mutation:
    """Parse a mutation, rejecting unknown keys so a misspelled ``where`` cannot affect all rows."""
    match entry:
        case {"insert": dict(values), **others} if not others:
            row_df = spark.range(1).select(
                *(lit(values[name]).alias(name) for name in values)
            )
            return Insert(row_df)
        case {"insert": str(selection), **others} if set(others) <= {"order"}:
            return Insert(spark.sql(selection), others.get("order", ()))
        case {"update": dict(values), "where": str(condition), **others} if not others:
            return Update(expr(condition), values)
        case {"delete": str(condition), **others} if not others:
            return Delete(expr(condition))
    raise ValueError(f"Not a change: {entry!r}")
