"""Spark session setup. These settings do not affect results, so any session can run the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid the sort-based fallback for sketches over more than 128 groups, such as pickup zones.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
}


def build_session(
    app_name: str = "tallymill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it.

    ``SQL_DEFAULTS`` apply only to keys not set by ``settings`` or the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class BackgroundExecutor:
    """Context manager that runs Spark actions sequentially on a background thread.

    A failed action cancels the remaining ones. Its exception is raised by ``wait``, or on exit
    unless the ``with`` block raised an exception of its own.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._thread = ThreadPoolExecutor(1)
        self._last: Future | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._thread.shutdown()
        if exc_type is None:
            self.wait()

    def start(self, action: Callable, *args: Any) -> None:
        """Queue an action that inherits the caller's job group and scheduler pool."""
        previous_future = self._last

        def run_after_previous() -> Any:
            if previous_future:
                previous_future.result()
            return action(*args)

        self._last = self._thread.submit(
            inheritable_thread_target(self._spark)(run_after_previous)
        )

    def wait(self) -> Any:
        """Wait for all queued actions and return the result of the last one."""
        return self._last.result() if self._last else None
