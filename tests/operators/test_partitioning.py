from pyspark.sql.functions import col, lit, md5, when, xxhash64

from tallymill.operators.partitioning import (
    with_pushdown_barrier,
    repartition_if_small,
    deduplicate_within_batches,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_repartitions_only_small_inputs_with_few_files(spark, tmp_path):
    source_df = spark.range(200_000).select(xxhash64("id").alias("noise"))
    for num_files in (1, 64):
        source_df.repartition(num_files).write.parquet(str(tmp_path / str(num_files)))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("1", "64")
    )
    assert "RoundRobinPartitioning" in get_physical_plan(
        repartition_if_small(single_file_df)
    )
    for df in (multi_file_df, spark.range(10), spark.range(10**12)):
        assert repartition_if_small(df) is df


def test_deduplicate_within_batches_keeps_one_copy_per_batch(spark):
    text = when(col("id") % 2 == 0, "copy")
    df = spark.range(1000, numPartitions=2).select(
        text.alias("text"), lit(1).alias("n")
    )
    assert_rows_equal(deduplicate_within_batches(df), [("copy", 1), (None, 1)] * 2)


def test_pushdown_barrier_prevents_recomputing_column_in_filter(spark):
    df = with_pushdown_barrier(spark.range(3), hashed=md5(col("id").cast("string")))
    assert (
        get_physical_plan(df.filter("hashed > '0' AND hashed < 'z'")).count("md5(") == 1
    )
