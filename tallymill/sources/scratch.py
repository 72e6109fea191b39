"""Checkpointing and scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from functools import cache
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Timeout for Spark to report the observed metrics of a finished job.
REPORT_SECONDS = 30.0


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Without that setting, a folder given to ``setCheckpointDir`` serves. Only a local session may
    have neither. It gets a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_local_temp_folder()


def make_unique_name(label: str) -> str:
    """Generate a folder, database or view name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tallymill/{make_unique_name(label)}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage, so it can be reused without recomputation.

    A checkpoint directory already set by the caller is left unchanged.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over all rows in the same pass.

    Spark reports observed metrics through its event queue, which drops events when a large job
    overloads it. On timeout, the metrics are computed from the checkpointed rows instead.
    """
    observation = Observation()
    result_queue = SimpleQueue()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = materialize(df.observe(observation, *aggregates))
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        return checkpointed_df, result_queue.get(timeout=REPORT_SECONDS)
    except Empty:
        return checkpointed_df, checkpointed_df.agg(*aggregates).first().asDict()


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallymill-")
