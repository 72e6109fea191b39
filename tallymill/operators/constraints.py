"""Primary-key, not-null and foreign-key constraints, which Parquet tables do not enforce."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when


@dataclass(frozen=True)
class NotNull:
    """Requires a non-null value. An empty string is not null."""

    kind: ClassVar[str] = "not_null"
    table: str
    column: str


@dataclass(frozen=True)
class PrimaryKey:
    """Requires a unique, non-null value. Every row with a duplicated value is a violation."""

    kind: ClassVar[str] = "primary_key"
    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value to exist in the parent table's column."""

    kind: ClassVar[str] = "foreign_key"
    table: str
    column: str
    parent_table: str
    parent_column: str


Constraint = NotNull | PrimaryKey | ForeignKey


class ConstraintError(ValueError):
    """Raised when rows violate an enforced constraint."""


def check_constraints(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> DataFrame:
    """Return one row per constraint, with total (``n_rows``) and violating (``n_broken``) counts.

    All not-null constraints on a table share one scan. Key constraints aggregate by value before
    any join, so a hot key is reduced to a single row and cannot skew the join.
    """
    if not constraints:
        raise ValueError("There are no rules to check")
    parent_tables = {c.parent_table for c in constraints if isinstance(c, ForeignKey)}
    if missing := sorted(
        parent_tables.union(c.table for c in constraints) - set(tables)
    ):
        raise ValueError(f"There is no table {', '.join(missing)}")
    reports = []
    not_null_by_table = defaultdict(list)
    for constraint in constraints:
        if isinstance(constraint, NotNull):
            not_null_by_table[constraint.table].append(constraint)
        else:
            reports.append(_check_key_constraint(tables, constraint))
    for table, table_constraints in not_null_by_table.items():
        n_rows = F.count("*")
        results = [
            _build_result_struct(c, n_rows, n_rows - F.count(c.column))
            for c in table_constraints
        ]
        reports.append(tables[table].agg(array(*results).alias("lines")))
    return reduce(DataFrame.union, reports).select(inline("lines"))


def enforce_constraints(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> None:
    """Raise ``ConstraintError`` if any row violates a constraint."""
    violations = (
        check_constraints(tables, constraints).filter(col("n_broken") > 0).collect()
    )
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{row.n_broken} rows break {row.rule_kind} on {row.table_name}.{row.column_name}"
                for row in violations
            )
        )


def _check_key_constraint(
    tables: Mapping[str, DataFrame], constraint: PrimaryKey | ForeignKey
) -> DataFrame:
    value, count = col("value"), col("count")
    value_counts = (
        tables[constraint.table].groupBy(col(constraint.column).alias("value")).count()
    )
    if isinstance(constraint, ForeignKey):
        parent_keys = tables[constraint.parent_table].select(
            col(constraint.parent_column).alias("parent")
        )
        value_counts = value_counts.join(
            parent_keys.distinct(), value == col("parent"), "left"
        )
        is_violation = value.isNotNull() & col("parent").isNull()
    else:
        is_violation = value.isNull() | (count > 1)
    result = _build_result_struct(
        constraint, F.sum(count), F.sum(when(is_violation, count))
    )
    return value_counts.agg(array(result).alias("lines"))


def _build_result_struct(
    constraint: Constraint, n_rows: Column, n_violations: Column
) -> Column:
    return struct(
        lit(constraint.table).alias("table_name"),
        lit(constraint.column).alias("column_name"),
        lit(constraint.kind).alias("rule_kind"),
        coalesce(n_rows, lit(0)).alias("n_rows"),
        coalesce(n_violations, lit(0)).alias("n_broken"),
    )
