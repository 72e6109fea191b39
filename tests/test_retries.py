"""Results must not change when failed tasks are retried and emit rows in a different order."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.operators.ranking import with_row_number_and_count, with_group_row_number
from tallymill.sources.scratch import materialize_with_metrics
from tallymill.sources.stored import StoredTable
from tests.support import assert_rows_equal

NUM_ROWS = 1000


@pytest.fixture
def unreliable(spark):
    """Yield ``NUM_ROWS`` IDs from tasks that fail once and randomize row order on every attempt."""

    def permute_and_fail_once(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This failure is made up for the test")

    spark.sparkContext.setLogLevel("OFF")
    yield spark.range(NUM_ROWS, numPartitions=3).mapInArrow(
        permute_and_fail_once, "id bigint"
    )
    spark.sparkContext.setLogLevel("ERROR")


def test_metrics_exclude_failed_task_attempts(unreliable):
    _, metrics = materialize_with_metrics(
        unreliable, rows=F.count("*"), total=F.sum("id")
    )
    assert metrics == {"rows": NUM_ROWS, "total": sum(range(NUM_ROWS))}


def test_row_numbers_are_stable_across_actions(unreliable):
    numbered_df, count = with_row_number_and_count(unreliable, [], "no")
    first_result = numbered_df.collect()
    assert sorted(row.no for row in first_result) == list(range(1, count + 1))
    assert_rows_equal(numbered_df.select("id", "no"), first_result)


def test_split_group_is_ranked_without_gaps(unreliable):
    ranked_df = with_group_row_number(
        unreliable.withColumn("g", lit(1)), ["g"], ["id"], max_group_rows=10
    )
    assert_rows_equal(ranked_df, [(i, 1, i + 1) for i in range(NUM_ROWS)])


def test_stored_table_appends_each_row_exactly_once(spark, unreliable, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(unreliable)
    assert_rows_equal(table.read(), zip(range(NUM_ROWS)))
