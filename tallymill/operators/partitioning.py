"""Utilities that control where and how often Spark evaluates expensive per-row work."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

_MIN_BYTES_PER_TASK = 128 * 1024
_BYTES_PER_CORE = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job.

    The estimate is good enough to choose between equivalent plans, but is not a guaranteed bound.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A compressed file with one row group is read by a single task, regardless of per-row cost.
    An input with enough bytes or files to keep the cores busy is returned without a shuffle.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes < num_cores * _BYTES_PER_CORE
        and max(1, len(df.inputFiles())) < num_partitions
    ):
        return df.repartition(num_partitions)
    return df


def limit_per_partition(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows of each partition. Tasks stop reading at the limit.

    Spark plans ``limit`` as a ``LocalLimit`` under a ``GlobalLimit``, but has no API for the
    local limit alone.
    """
    spark = df.sparkSession
    local_limit_plan = df.limit(max_rows)._jdf.queryExecution().analyzed().child()
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` lacks the partial aggregation used in batch queries, so it
    shuffles every duplicate of a row to one task. This function provides that map-side step.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking pushdown of later filters on them.

    Spark pushes a filter below a projection by inlining the projected expressions, so they are
    evaluated once per reference. It cannot push such a filter below a generator.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(columns_struct)))
