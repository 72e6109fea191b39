import pytest
from pyspark.sql.functions import raise_error

from tallymill.sources.stored import StoredTable, list_superseded_folders
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal

SCHEMA = "k string, v int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["k"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_table(spark, values, SCHEMA)


def test_table_is_empty_before_first_write(table, rows):
    assert not table.exists()
    assert table.read().collect() == []
    table.upsert(rows(("a", 1)))
    assert table.exists()
    assert_rows_equal(table.read(), [("a", 1)])


def test_upsert_replaces_all_existing_rows_for_key(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(rows(("a", None), (None, 5), ("c", 6), ("c", 7)))
    table.append(rows(("a", 8)))
    assert_rows_equal(
        table.read(), [("a", None), ("a", 8), ("b", 3), (None, 5), ("c", 6), ("c", 7)]
    )


def test_table_can_be_replaced_from_its_own_snapshot(table, rows):
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", snapshot_df.v + 1))
    assert_rows_equal(table.read(), [("a", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_columns_are_resolved_by_name(spark, table):
    written_df = table.append(
        create_local_table(spark, [(True, "a")], "other boolean, k string")
    )
    assert_rows_equal(written_df, [("a", None)])


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("v", raise_error("lost").cast("int")))
    assert_rows_equal(table.read(), [("a", 1)])


def test_uncommitted_files_are_ignored(table, rows, tmp_path):
    table.replace(rows(("a", 1)))
    uncommitted_dir = tmp_path / "table" / "write=00000002-replace"
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    rows(("a", 99)).write.option(success_marker_option, "false").parquet(
        str(uncommitted_dir)
    )
    assert_rows_equal(table.read(), [("a", 1)])
    table.append(rows(("b", 2)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_compaction_preserves_rows_and_replaces_input_files(table, rows):
    for value in range(3):
        table.upsert(rows(("a", value), (str(value), value)))
    table.compact()
    assert_rows_equal(table.read(), [("a", 2), ("0", 0), ("1", 1), ("2", 2)])
    assert all("-replace/" in path for path in table.read().inputFiles())


def test_small_writes_do_not_rewrite_large_base_files(spark, table, rows):
    expected = {str(i): [i] for i in range(50_000)}
    base_files = table.append(
        spark.range(50_000).selectExpr("string(id) k", "int(id) v")
    ).inputFiles()
    for step in range(100):
        key = str(step * step % 23)
        if step % 3:
            table.append(rows((key, -step)))
            expected[key].append(-step)
        else:
            table.upsert(rows((key, -step)))
            expected[key] = [-step]
    assert_rows_equal(
        table.read(), [(key, v) for key, values in expected.items() for v in values]
    )
    input_files = table.read().inputFiles()
    assert set(base_files) <= set(input_files)
    assert (
        len({path.rpartition("/")[0] for path in input_files})
        <= 2 * table.compact_after
    )


def test_interrupted_merge_leaves_table_unchanged(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["k"], compact_after=2)
    table.replace(rows(("a", 0), ("b", 0)))
    table.upsert(rows(("a", 1)))
    table.append(rows(("b", 2)))
    table.append(rows(("a", 3)))
    (success_marker,) = tmp_path.glob("*-merge-*/_SUCCESS")
    success_marker.unlink()
    assert_rows_equal(table.read(), [("a", 1), ("a", 3), ("b", 0), ("b", 2)])
    table.append(rows(("c", 4)))
    assert_rows_equal(table.read(), [("a", 1), ("a", 3), ("b", 0), ("b", 2), ("c", 4)])
    assert len(list_superseded_folders(spark, table.folder)) == 5


def test_upsert_requires_key(spark, rows, tmp_path):
    with pytest.raises(ValueError, match="no key"):
        StoredTable(spark, str(tmp_path), SCHEMA).upsert(rows())


def test_start_from_does_not_copy_or_modify_source_table(spark, rows, tmp_path):
    source_dir = str(tmp_path / "first")
    table_dir = str(tmp_path / "table")
    rows(("a", 1), ("b", 2)).write.parquet(source_dir)
    table = StoredTable(spark, table_dir, SCHEMA, ["k"], start_from=source_dir)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    table.upsert(rows(("a", 3)))
    assert_rows_equal(table.read(), [("a", 3), ("b", 2)])
    assert_rows_equal(StoredTable(spark, table_dir, SCHEMA).read(), [("a", 3)])
    table.replace(rows(("c", 4)))
    assert_rows_equal(table.read(), [("c", 4)])
    assert_rows_equal(spark.read.parquet(source_dir), [("a", 1), ("b", 2)])


def test_newest_by_keeps_latest_row_regardless_of_write_order(spark, rows, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, ["k"], newest_by=["v"], compact_after=2
    )
    for batch in (
        [("a", 5), (None, 1)],
        [("a", 5)],
        [("a", 4), (None, 2)],
        [("a", 3), ("b", 0)],
    ):
        table.upsert(rows(*batch))
    assert_rows_equal(table.read(), [("a", 5), (None, 2), ("b", 0)])


def test_only_folders_before_last_replace_are_superseded(spark, table, rows):
    assert list_superseded_folders(spark, table.folder) == []
    for write in (table.append, table.upsert, table.replace, table.append):
        write(rows(("a", 1)))
    names = [
        folder.rsplit("=")[-1]
        for folder in list_superseded_folders(spark, table.folder)
    ]
    assert names == ["00000001-append", "00000002-upsert"]
