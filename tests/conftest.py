import os
from pathlib import Path

import pytest

from tallymill.session import build_session
from tests.damage import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to expose time zone bugs.

    Failed tasks are retried, as they would be on a cluster.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("tallymill-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "odd", "damaged"])
def data_dir(request, small_data_dir, tmp_path_factory):
    """Provide the sample data, a copy with extra nulls and duplicates, or a small corrupted one."""
    if request.param == "damaged":
        return write_corrupted_copy(
            small_data_dir, str(tmp_path_factory.mktemp("damaged"))
        )
    dataset_dir = Path(small_data_dir).parent / request.param
    if request.param == "odd" and not dataset_dir.is_dir():
        pytest.skip("The copy with nulls and repeats is not installed")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def small_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
