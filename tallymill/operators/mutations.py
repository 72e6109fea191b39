"""``INSERT``, ``UPDATE``, ``DELETE`` and upsert operations as DataFrame transformations."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallymill.operators.joins import anti_join
from tallymill.operators.ranking import with_row_number_and_count


@dataclass(frozen=True)
class Insert:
    """Insert rows, assigning sequential keys sorted by the ``order`` columns.

    The ``order`` columns need not exist in the table. Table columns missing from ``rows`` are null.
    """

    rows: DataFrame
    order: Sequence[str] = ()


@dataclass(frozen=True)
class Update:
    """Set columns to literals or expressions in the rows that match a condition."""

    where: Column
    values: Mapping[str, Any]


@dataclass(frozen=True)
class Delete:
    """Delete the rows that match a condition."""

    where: Column


Mutation = Insert | Update | Delete


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that have a subset of the table's columns, filling the rest with null."""
    _require_columns(table, rows.columns)
    return table.unionByName(rows, allowMissingColumns=True)


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set columns where ``condition`` is true. All expressions use the pre-update row."""
    _require_columns(table, values)
    dtypes = dict(table.dtypes)
    return table.withColumns(
        {
            name: when(condition, lit(value).cast(dtypes[name])).otherwise(col(name))
            for name, value in values.items()
        }
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. Rows where it is null are kept."""
    return table.filter(~coalesce(condition, lit(False)))


def apply_mutations(
    table: DataFrame, mutations: Iterable[Mutation], key: str, last_key: int
) -> tuple[DataFrame, int]:
    """Apply mutations in order, as a single query plan over the table.

    Generated keys start after ``last_key``. Returns the updated table and the new last key.
    """
    for mutation in mutations:
        match mutation:
            case Insert(rows, order):
                numbered_df, count = with_row_number_and_count(rows, order, key)
                keyed_df = numbered_df.withColumn(key, col(key) + last_key)
                table = insert_rows(
                    table, keyed_df.drop(*set(order) - set(table.columns))
                )
                last_key += count
            case Update(condition, values):
                table = update_where(table, condition, values)
            case Delete(condition):
                table = delete_where(table, condition)
            case _:
                raise TypeError(f"Not a change: {mutation!r}")
    return table, last_key


def find_missing_keys(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``source`` that are missing from ``target``."""
    return anti_join(source.select(*key).distinct(), target, key, is_unique=True)


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new keys and update existing ones with the source's columns, including nulls.

    Both DataFrames must have one row per key. Adds an ``outcome`` column with the value
    ``inserted``, ``updated`` (matched, even if no value changed) or ``kept``.
    """
    _require_columns(target, source.columns)
    update_cols = [name for name in source.columns if name not in key]
    incoming = source.select(*key, struct(*update_cols).alias("_new"))
    merged = target.withColumn("_known", lit(True)).join(incoming, list(key), "full")
    is_target_only = col("_new").isNull()
    values = {
        name: when(is_target_only, col(name)).otherwise(col("_new")[name])
        for name in update_cols
    }
    outcome = (
        when(is_target_only, "kept")
        .when(col("_known"), "updated")
        .otherwise("inserted")
    )
    return merged.withColumns(values).select(*target.columns, outcome.alias("outcome"))


def update_from(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add or overwrite target columns from ``source``, which must have one row per key.

    Unmatched target rows get null in those columns. Keys found only in the source are ignored.
    """
    update_cols = [name for name in source.columns if name not in key]
    return target.drop(*update_cols).join(source, list(key), "left")


def _require_columns(table: DataFrame, columns: Iterable[str]) -> None:
    if missing := sorted(set(columns) - set(table.columns)):
        raise ValueError(f"The table has no column {', '.join(missing)}")
