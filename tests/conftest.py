import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lexiclass.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="lexiclass-tests-")
    session = build_session("local[8]", "lexiclass-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.lexiclass.inputPartitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": checkpoints,
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
