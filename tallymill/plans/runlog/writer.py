"""Append a run's events to the run log table."""

from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, posexplode

from tallymill.functions.times import format_log_time
from tallymill.operators.joins import semi_join
from tallymill.operators.ranking import with_row_number_and_count
from tallymill.plans.runlog.lines import FINISHED, LOAD, STARTED
from tallymill.session import BackgroundExecutor
from tallymill.sources.stored import StoredTable


class RunLogger:
    """Logs the steps of a run, writing one line per event for each dataset in the run.

    If ``as_of`` is given, timestamps are shifted to that date, so that a later freshness check for
    the same date treats the run's loads as fresh.

    Lines are written in order in the background. Exiting the ``with`` block waits for pending
    writes, even after an exception.
    """

    def __init__(
        self, log_table: StoredTable, datasets: DataFrame, as_of: date | None = None
    ):
        self._log = log_table
        self._datasets = datasets.select("dataset_id").distinct()
        self._step = None
        self._dataset_count = 0
        self._last_line_id = 0
        self._clock_shift = as_of - date.today() if as_of else timedelta()
        self._writer = BackgroundExecutor(log_table.spark)

    def __enter__(self) -> Self:
        self._writer.start(self._find_line_ids)
        return self

    def __exit__(self, *exc_info) -> None:
        self._writer.__exit__(*exc_info)

    def begin(self, step: str) -> None:
        """Log the end of the previous step, if any, and the start of ``step``.

        For the load step, this blocks until the start event is persisted, so that no table is
        modified before the load is logged.
        """
        finish_events = [(FINISHED, self._step)] if self._step else []
        self._writer.start(self._append, self._lines([*finish_events, (STARTED, step)]))
        self._step = step
        if step == LOAD:
            self._writer.wait()

    def finish(self, succeeded: DataFrame) -> None:
        """Log the end of the last step for the datasets present in ``succeeded``."""
        self._writer.start(
            self._append, self._lines([(FINISHED, self._step)]), succeeded
        )

    def _lines(self, events: list[tuple[str, str]]) -> list[str]:
        timestamp = format_log_time(datetime.now() + self._clock_shift)
        return [f"{timestamp}, {status}, {step}" for status, step in events]

    def _find_line_ids(self) -> None:
        self._datasets, self._dataset_count = with_row_number_and_count(
            self._datasets, [], "place"
        )
        # Line ids increase across writes, so scan the full log only if the last write is empty.
        for read_log in (self._log.read_last_write, self._log.read):
            if (
                last_rows := read_log()
                .select("line_id")
                .orderBy(desc("line_id"))
                .take(1)
            ):
                self._last_line_id = last_rows[0].line_id
                return

    def _append(self, messages: list[str], succeeded: DataFrame | None = None) -> None:
        if not self._dataset_count:
            return
        datasets = self._datasets
        if succeeded is not None:
            datasets = semi_join(datasets, succeeded, ["dataset_id"], is_unique=True)
        lines = datasets.select(
            "*", posexplode(lit(messages)).alias("event", "log_line")
        )
        offset = col("event").cast("bigint") * self._dataset_count + col("place")
        self._log.append(lines.withColumn("line_id", self._last_line_id + offset))
        self._last_line_id += len(messages) * self._dataset_count
