import os
from pathlib import Path

import pytest

from sessioncast.runtime import build_session
from tests import made_up
from tests.support import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    """Apply cluster-like settings so small tables use the same execution paths as large ones."""
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request, spark):
    """Run a test once with default settings and once with cluster-like settings."""
    with settings(spark, CLUSTER_LIKE_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def small_sample():
    """Return the path to the sample dataset with 900 training sessions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def model_sample():
    """Return the path to the sample dataset with 9,000 training sessions, enough to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write dirty, skewed synthetic tables where one visitor and one domain each account for a third of the rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def unusable(tmp_path_factory):
    """Write synthetic tables that contain only invalid data."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("unusable"), **made_up.make_invalid_tables()
    )
