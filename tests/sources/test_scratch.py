from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallymill.sources import scratch


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    first_path, second_path = (
        scratch.make_scratch_path(spark, "job") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)

    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_materialize_respects_checkpoint_dir_set_by_caller(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        materialized_df = scratch.materialize(spark.range(3))
        assert list(tmp_path.glob("*/rdd-*")) and materialized_df.count() == 3
    finally:
        spark.sparkContext.setCheckpointDir(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_only_local_session_falls_back_to_temp_dir(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    if master == "local[2]":
        assert Path(scratch.get_shared_folder(session)).is_dir()
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(session)


def test_metrics_are_returned_when_observation_times_out(spark, monkeypatch):
    test_finished = Event()
    monkeypatch.setattr(scratch, "REPORT_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: test_finished.wait()))
    _, metrics = scratch.materialize_with_metrics(spark.range(4), top=F.max("id"))
    test_finished.set()
    assert metrics == {"top": 3}
