"""Skew-resistant ranking and window operators that avoid sending a large group to one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
)

from tallymill.sources.scratch import materialize_with_metrics

# Maximum number of rows from one group that a single task may sort.
MAX_GROUP_ROWS = 1_000_000
# A smaller group still causes a straggler task if it exceeds this fraction of all rows, unless
# it has so few rows that the sort time is negligible.
_STRAGGLER_SHARE = 0.1
_STRAGGLER_MIN_ROWS = 20_000

SortOrder = Sequence[Column | str]

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 256
# With a base range of 2**16 values, two levels of this fan-out cover all 64-bit integers.
_RANGES_PER_LEVEL = 2**24


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    salted: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark limits each group to ``n`` rows per input task before the shuffle. If ``n`` times the
    number of tasks is still too large for one task, ``salted`` first takes the top rows within
    salt buckets. Salting is always used when ``n`` exceeds Spark's window group limit threshold,
    above which Spark skips the pre-shuffle limit.
    """

    def take_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank_no", rank).filter(col("rank_no") <= n)

    if salted or n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted_df = df.withColumn("_bucket", spark_partition_id() % _SALT_BUCKETS)
        df = take_top_n(salted_df, *group_cols, "_bucket").drop("_bucket", "rank_no")
    return take_top_n(df, *group_cols)


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive row numbers from 1, following ``order_by`` or, if empty, the input order."""
    numbered_df, _ = with_row_number_and_count(df, order_by, output_col)
    return numbered_df


def with_row_number_and_count(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Return the result of ``with_row_number`` and the total row count.

    Each task numbers its own sorted partition, offset by the sizes of the preceding partitions.
    The partitions are materialized to shared storage first, so task retries cannot change the
    numbering. Only one row per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned_df, metrics = materialize_with_metrics(
        sorted_df.withColumns(position_cols),
        rows=count("*"),
        last_slice=F.max("_slice"),
    )
    offsets = [1]
    if metrics["last_slice"]:
        partition_stats = sorted(
            partitioned_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
        )
        starts = accumulate((size for _, _, size in partition_stats), initial=1)
        offset_by_partition = {
            pid: start - min_id
            for (pid, min_id, _), start in zip(partition_stats, starts)
        }
        offsets = [
            offset_by_partition.get(pid, 0) for pid in range(metrics["last_slice"] + 1)
        ]
    # Pass all offsets as a single string literal to avoid one JVM call per offset.
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    row_number = col("_place") + get(offsets_array, col("_slice"))
    return (
        partitioned_df.withColumn(output_col, row_number).drop(*position_cols),
        metrics["rows"],
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
    size_stats: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum of a non-null ``amount``, including the current row.

    Group sizes are computed first, so ``df`` is scanned more than once. If the largest group is
    small, a single window is used. Otherwise the rows are range-partitioned so that a large
    group spans many tasks, and each partition is offset by the total of the preceding ones.

    Pass ``size_stats``, with the ``largest`` group's row count and the ``total`` row count, to
    skip the scan that computes them.
    """

    def running_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))

    if not _has_large_group(
        size_stats or _get_group_size_stats(df, group_cols), max_group_rows
    ):
        return df.withColumn(output_col, running_sum(*group_cols))

    join_keys = {"_group": struct(*group_cols), "_slice": spark_partition_id()}
    partitioned_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*group_cols, *order_by).withColumns(join_keys),
        slices=F.max("_slice") + 1,
    )
    cumulative_amount = F.sum("_amount").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    # Only a partition's first group can have earlier rows, so this has at most one row per partition.
    offsets_df = (
        partitioned_df.groupBy(*join_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(*join_keys, (cumulative_amount - col("_amount")).alias("_before"))
        .filter(col("_before") != 0)
    )
    # Repartition by ID, as the window's hash partitioning could send several ranges of one group to one task.
    return (
        partitioned_df.repartitionById(metrics["slices"], "_slice")
        .withColumn(output_col, running_sum("_slice", *group_cols))
        .join(broadcast(offsets_df), list(join_keys), "left")
        .withColumn(output_col, col(output_col) + coalesce("_before", lit(0)))
        .drop(*join_keys, "_before")
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute ``ROW_NUMBER`` over groups of any size, as the bigint column ``rank_no``.

    Tied rows stay in the same task, so ``order_by`` should end with a tiebreaker column.
    """
    return with_running_total(
        df, group_cols, order_by, lit(1), "rank_no", max_group_rows
    )


def with_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    sequence_col: str,
    value: Column,
    output_col: str,
    range_size: int = 2**16,
) -> DataFrame:
    """Compute ``LEAD`` over groups of any size: ``value`` from the group's next row, or null.

    ``sequence_col`` must be an integer column that is unique within a group, so a range of
    ``range_size`` values holds at most that many of the group's rows. Most rows find their
    successor within their range. Only the first and last row of each range move up to a much
    wider range, and only the boundary rows of those reach the final per-group window. This
    bounds the size of every task, however sparse the sequence is.
    """

    def compute_lead(input_df: DataFrame, range_sizes: Sequence[int]) -> DataFrame:
        if not range_sizes:
            group_window = Window.partitionBy(*group_cols).orderBy(sequence_col)
            return input_df.withColumn(output_col, lead("_value").over(group_window))
        window = Window.partitionBy(*group_cols, "_stretch").orderBy(sequence_col)
        is_first_col = f"_is_first_{len(range_sizes)}"
        is_last_col = f"_is_last_{len(range_sizes)}"
        lead_df = input_df.withColumn(
            "_stretch", floor(col(sequence_col) / range_sizes[0])
        ).withColumns(
            {
                output_col: lead("_value").over(window),
                is_first_col: lag(sequence_col).over(window).isNull(),
                is_last_col: lead(sequence_col).over(window).isNull(),
            }
        )
        boundary_df = compute_lead(
            lead_df.filter(col(is_first_col) | col(is_last_col)), range_sizes[1:]
        )
        resolved_df = lead_df.filter(~col(is_last_col))
        return resolved_df.unionByName(boundary_df.filter(is_last_col)).drop(
            is_first_col, is_last_col
        )

    result_df = compute_lead(
        df.withColumn("_value", value), [range_size, range_size * _RANGES_PER_LEVEL]
    )
    return result_df.drop("_value", "_stretch")


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``order_cols`` descending."""
    return top_n_per_group(df, key_cols, [desc(name) for name in order_cols], 1).drop(
        "rank_no"
    )


def head_and_tail(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by ``order_col``, with ``table_end`` and ``row_no``."""
    head_df = df.orderBy(asc(order_col)).limit(n).withColumn("table_end", lit("head"))
    tail_df = df.orderBy(desc(order_col)).limit(n).withColumn("table_end", lit("tail"))
    row_no = F.row_number().over(Window.partitionBy("table_end").orderBy(order_col))
    return head_df.unionByName(tail_df).select(
        "table_end", row_no.alias("row_no"), *df.columns
    )


def _get_group_size_stats(
    df: DataFrame, group_cols: Sequence[str]
) -> dict[str, int | None]:
    group_sizes_df = df.groupBy(*group_cols).agg(count("*").alias("_rows"))
    stats_df = group_sizes_df.agg(
        F.max("_rows").alias("largest"), F.sum("_rows").alias("total")
    )
    return stats_df.first().asDict()


def _has_large_group(size_stats: Mapping[str, int | None], max_group_rows: int) -> bool:
    largest = size_stats["largest"] or 0
    total = size_stats["total"] or 0
    return largest > min(
        max_group_rows, max(_STRAGGLER_SHARE * total, _STRAGGLER_MIN_ROWS)
    )
