"""Shared corpus utilities for normalizing documents and joining per-document results to them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, max_by, split, struct

from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.partitioning import repartition_if_small
from tallymill.session import session_settings
from tallymill.sources.scratch import make_scratch_path, make_unique_name

# Per-document results grow with the corpus. Above this size they use a shuffle join.
MAX_DOC_RESULT_BROADCAST_BYTES = 16 * 1024 * 1024

_MAX_TASKS_PER_PARTITION = 8
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id.

    The row with the lexicographically greatest text is kept, with ties broken by the other columns.
    Ids are checked first, so texts are shuffled only if there are duplicates.
    """
    valid_df = docs_df.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    row = struct("*")
    selected_row = max_by(row, struct(text_or_empty(), row.cast("string")))
    return valid_df.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def select_texts(docs_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns`` for each document."""
    columns = {
        "doc_id": col("doc_id").cast("bigint"),
        "text": text_or_empty(),
        **extra_columns,
    }
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return repartition_if_small(deduplicate_by_id(docs_df).select(*aliased_columns))


def prepare_for_text_join(results_df: DataFrame) -> DataFrame:
    """Materialize per-document results and broadcast them if small, to avoid shuffling texts."""
    return broadcast_if_small(results_df, MAX_DOC_RESULT_BROADCAST_BYTES)


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, keeping all columns."""
    join_key = make_unique_name("dropped")
    excluded_ids_df = prepare_for_text_join(
        excluded_df.select(col("doc_id").alias(join_key))
    )
    return deduplicate_by_id(docs_df).join(
        excluded_ids_df, col("doc_id") == col(join_key), "left_anti"
    )


def write_intermediate_table(df: DataFrame) -> DataFrame:
    """Write a large intermediate result to shared scratch storage as Parquet and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning. Upstream shuffle
    files are removed immediately, so that disk usage does not accumulate across a job's steps.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "corpus")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(
            **{"compression": "zstd", "parquet.block.size": 2**24}
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def estimate_num_partitions(
    df: DataFrame, total_bytes: int, bytes_per_partition: int
) -> int:
    """Return enough partitions to bound their size, and at least the shuffle partition count."""
    return max(_get_shuffle_partitions(df), -(-total_bytes // bytes_per_partition))


def group_by_partition_id(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group by a zero-based partition id. Unlike hash partitioning, this balances tasks evenly."""
    num_tasks = min(
        num_partitions, _MAX_TASKS_PER_PARTITION * _get_shuffle_partitions(df)
    )
    return df.repartitionById(num_tasks, partition_col).groupBy(partition_col)


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array literal from a single string, avoiding one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
