import pytest
from pyspark.errors import AnalysisException

from tallymill.sources import catalog
from tests.support import assert_rows_equal


@pytest.fixture
def database(spark):
    return catalog.create_scratch_database(spark, "test")


def test_run_script_executes_statements_in_order(spark, database):
    script = rf"""
        -- It's a comment; really.
        CREATE TABLE {database}.t (a STRING, b INT DEFAULT 7) USING parquet;;
        /* Another; comment */ INSERT INTO {database}.t (a) VALUES ('x;y'), ('it\'s; --'), (:bound);
        SELECT a AS `a;`, b FROM {database}.t; -- The end.
    """
    result = catalog.run_script(spark, script, {"bound": "'; DROP"})
    assert_rows_equal(result, [("x;y", 7), ("it's; --", 7), ("'; DROP", 7)])


def test_run_script_rejects_comment_only_script(spark):
    with pytest.raises(ValueError, match="no statement"):
        catalog.run_script(spark, "-- nothing\n; /* at all */")


def test_save_table_respects_save_mode_when_table_exists(spark, database):
    table = f"{database}.numbers"
    assert catalog.save_table(spark.range(1), table).count() == 1
    with pytest.raises(AnalysisException):
        catalog.save_table(spark.range(2), table, "fail")
    assert catalog.save_table(spark.range(3), table, "ignore").count() == 1
    assert catalog.save_table(spark.range(0), table, "replace").count() == 0
    assert catalog.list_tables(spark, database) == ["numbers"]


def test_add_column_if_absent_is_idempotent(spark, database):
    table = f"{database}.numbers"
    catalog.save_table(spark.range(1), table)
    assert catalog.add_column_if_absent(spark, table, "extra", "double")
    assert not catalog.add_column_if_absent(spark, table, "EXTRA", "double")
    assert_rows_equal(spark.table(table), [(0, None)])
