"""Read and parse run log lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    monotonically_increasing_id,
    split,
    substring_index,
    trim,
    when,
)

from tallymill.functions.times import parse_log_time
from tallymill.operators.ranking import with_row_number

# Status and step names exactly as they appear in the log.
STARTED, FINISHED = "Started", "Finished"
EXTRACT, TRANSFORM, LOAD = STEPS = ("do_Extract", "do_Transform", "do_Load")


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the run log from a directory with one text file per dataset, named like ``17.log``.

    A large file is split across tasks, so lines are ordered by their split's start offset first.
    """
    lines = spark.read.text(log_dir).select(
        substring_index("_metadata.file_name", ".", 1)
        .cast("bigint")
        .alias("dataset_id"),
        col("value").alias("log_line"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
    )
    numbered = with_row_number(lines, ["dataset_id", "block", "place"], "line_id")
    return numbered.select("line_id", "dataset_id", "log_line")


def parse_lines(log: DataFrame) -> DataFrame:
    """Parse each line into ``logged_at``, ``status`` and ``task``. Supports streaming DataFrames.

    For a malformed line, all three are null and ``problem`` is ``field_count`` or ``bad_time``.
    """
    fields = col("fields")
    logged_at = col("logged_at")
    has_three_fields = array_size(fields) == 3
    parse_error = when(~has_three_fields, "field_count").when(
        logged_at.isNull(), "bad_time"
    )
    return (
        log.withColumn("fields", split("log_line", ",", 4))
        .withColumn("time_text", when(has_three_fields, trim(get(fields, 0))))
        .withColumn("logged_at", parse_log_time(col("time_text")))
        .select(
            "line_id",
            "dataset_id",
            logged_at,
            when(logged_at.isNotNull(), trim(get(fields, 1))).alias("status"),
            when(logged_at.isNotNull(), trim(get(fields, 2))).alias("task"),
            parse_error.alias("problem"),
        )
    )


def is_event(status: str, task: str) -> Column:
    """Return a predicate matching parsed lines with exactly this status and task."""
    return (col("status") == status) & (col("task") == task)
