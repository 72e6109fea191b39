import pytest

from tallymill.operators import constraints
from tallymill.operators.constraints import ForeignKey, NotNull, PrimaryKey
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal

RULES = [
    PrimaryKey("child", "id"),
    NotNull("child", "name"),
    ForeignKey("child", "parent_id", "parent", "id"),
]


def tables(spark, child_rows):
    return {
        "child": create_local_table(
            spark, child_rows, "id int, name string, parent_id int"
        ),
        "parent": create_local_table(spark, [(1,), (1,), (None,)], "id int"),
    }


def test_counts_all_violating_rows(spark):
    child_rows = [(1, "", 1), (1, None, 7), (None, "c", 7), (2, "d", None)]
    assert_rows_equal(
        constraints.check_constraints(tables(spark, child_rows), RULES),
        [
            ("child", "id", "primary_key", 4, 3),
            ("child", "name", "not_null", 4, 1),
            ("child", "parent_id", "foreign_key", 4, 2),
        ],
    )


def test_empty_table_has_no_violations(spark):
    report = constraints.check_constraints(tables(spark, []), RULES)
    assert_rows_equal(report.select("n_rows", "n_broken"), [(0, 0)] * 3)


def test_enforce_constraints_error_names_violated_constraint(spark):
    constraints.enforce_constraints(tables(spark, [(1, "a", 1)]), RULES)
    with pytest.raises(
        constraints.ConstraintError, match="foreign_key on child.parent_id"
    ):
        constraints.enforce_constraints(tables(spark, [(1, "a", 2)]), RULES)
