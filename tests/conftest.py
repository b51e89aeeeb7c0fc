import os

import pytest
from pyspark.sql import SparkSession

from starmill.session import get_or_create_session
from starmill.sources.scratch import Scratch
from tests.samples import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    # maxFailures=2 in the master URL allows one retry per task, mimicking task retries on a cluster.
    session = get_or_create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory of hand-built edge-case tables with many nulls, duplicates, ties and hot keys."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)
