"""Queries over the ``run_log`` table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.runlog import analysis
from tallymill.plans.runlog.lines import parse_lines
from tallymill.sources.tables import read_table

AS_OF = date(2025, 1, 15)


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into timestamp, status and task, flagging malformed lines.

    ``problem`` is ``field_count``, ``bad_time`` or null. Malformed lines never fail the query,
    because the log is needed most after a crash that may have corrupted it.
    """
    return parse_lines(read_table(spark, data_dir, "run_log"))


def run_log_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's last finished load and whether it is fresh as of 15 January 2025.

    Columns: ``dataset_id``, ``loaded_at``, ``age_months``, ``is_fresh``, ``release_period``. A
    load is fresh for five calendar months, and a dataset with no finished load is stale.
    """
    return analysis.compute_freshness(read_table(spark, data_dir, "run_log"), AS_OF)


def run_log_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step from which each dataset's latest run must resume.

    A run begins when its extract step starts, given by ``run_line_id`` and ``run_started_at``.
    ``resume_task`` is null if all three steps have finished since then.
    """
    return analysis.restart_points(read_table(spark, data_dir, "run_log"))


def run_log_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each logged step, including steps that never finished.

    There is one row per start event. ``finished_at`` and ``duration_seconds`` are null unless the
    step's next event is a finish event. Clock skew can make a duration negative.
    """
    return analysis.step_durations(read_table(spark, data_dir, "run_log"))
