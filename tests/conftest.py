"""Fixtures for the Spark session and input data directories."""

import os

import pytest

from shelfloom.session import build_session
from tests.support import awkward
from tests.support.tables import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    """Parametrize a test over the sample, edge-case and empty input directories.

    Broadcast joins are disabled for the edge cases to exercise the salted joins for large tables.
    """
    conf_overrides = (
        {"spark.sql.autoBroadcastJoinThreshold": -1}
        if request.param == "awkward"
        else {}
    )
    with settings(spark, conf_overrides):
        yield request.getfixturevalue(f"{request.param}_dir")
