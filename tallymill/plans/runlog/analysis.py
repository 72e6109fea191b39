"""Per-dataset status and metrics derived from the run log.

The log may be heavily skewed toward one dataset. The last matching line is therefore found with an
aggregate, which is partially computed before the shuffle, rather than a per-dataset window.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from tallymill.functions.periods import release_period
from tallymill.functions.times import calendar_months_between, seconds_between
from tallymill.operators.partitioning import with_pushdown_barrier
from tallymill.operators.ranking import with_lead
from tallymill.plans.runlog.lines import (
    EXTRACT,
    FINISHED,
    LOAD,
    STARTED,
    STEPS,
    is_event,
    parse_lines,
)

# GDP figures are released twice a year, so a load stays fresh for this many calendar months.
FRESHNESS_MONTHS = 5


def get_load_status(log: DataFrame) -> DataFrame:
    """Return each dataset's finished-load count, malformed-line count and last load.

    Supports streaming DataFrames.
    """
    is_finished_load = is_event(FINISHED, LOAD)
    return (
        parse_lines(log)
        .groupBy("dataset_id")
        .agg(
            count_if(is_finished_load).alias("loads"),
            count("problem").alias("bad_lines"),
            _last_line_id(is_finished_load).alias("load_line_id"),
            _last_line_timestamp(is_finished_load).alias("loaded_at"),
        )
    )


def compute_freshness(
    log: DataFrame, as_of: date, max_age_months: int = FRESHNESS_MONTHS
) -> DataFrame:
    """Return the timestamp, age, freshness flag and release period of each dataset's last load."""
    loaded_at = col("loaded_at")
    age_months = calendar_months_between(loaded_at, lit(as_of))
    # Most lines cannot be a finished load. Blank them to save parsing; filtering them out could
    # drop their datasets from the result.
    line = col("log_line")
    candidate_line = when(
        line.contains(LOAD) & line.contains(FINISHED), line
    ).otherwise("")
    return get_load_status(log.withColumn("log_line", candidate_line)).select(
        "dataset_id",
        loaded_at,
        age_months.alias("age_months"),
        coalesce(age_months <= max_age_months, lit(False)).alias("is_fresh"),
        release_period(loaded_at).alias("release_period"),
    )


def restart_points(log: DataFrame) -> DataFrame:
    """Return the start and the first unfinished step of each dataset's latest run."""
    is_run_start = is_event(STARTED, EXTRACT)

    def step_if_unfinished(step: str) -> Column:
        is_finished = _last_line_id(is_event(FINISHED, step)) > _last_line_id(
            is_run_start
        )
        return when(is_finished, None).otherwise(step)

    return (
        parse_lines(log)
        .groupBy("dataset_id")
        .agg(
            _last_line_id(is_run_start).alias("run_line_id"),
            _last_line_timestamp(is_run_start).alias("run_started_at"),
            coalesce(*map(step_if_unfinished, STEPS)).alias("resume_task"),
        )
    )


def find_unfinished_loads(log: DataFrame) -> DataFrame:
    """Return the ids of datasets whose most recently started load has not finished."""
    start_id, finish_id = (
        _last_line_id(is_event(status, LOAD)) for status in (STARTED, FINISHED)
    )
    return (
        parse_lines(log.filter(col("log_line").contains(LOAD)))
        .groupBy("dataset_id")
        .agg(
            coalesce(start_id > finish_id, start_id.isNotNull()).alias("is_unfinished")
        )
        .filter("is_unfinished")
        .select("dataset_id")
    )


def step_durations(log: DataFrame) -> DataFrame:
    """Return one row per step start, with its end time and duration.

    Both are null unless the next event for the same dataset and step is a finish event.
    """
    status = col("status")
    is_step = status.isin(STARTED, FINISHED) & col("task").isin(*STEPS)
    events = with_pushdown_barrier(parse_lines(log), is_step=is_step).filter("is_step")
    end_time = when(status == FINISHED, col("logged_at"))
    paired = with_lead(
        events, ["dataset_id", "task"], "line_id", end_time, "finished_at"
    )
    duration = seconds_between(col("logged_at"), col("finished_at")).cast("bigint")
    return paired.filter(status == STARTED).select(
        "line_id",
        "dataset_id",
        "task",
        col("logged_at").alias("started_at"),
        "finished_at",
        duration.alias("duration_seconds"),
    )


def _last_line_id(condition: Column) -> Column:
    return F.max(when(condition, col("line_id")))


def _last_line_timestamp(condition: Column) -> Column:
    return max_by("logged_at", when(condition, col("line_id")))
