"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from termtrail.session import build_session
from termtrail.sources.tables import read_table
from tests import awkward
from tests.support import LARGE_TABLE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def tables():
    """Return a function that resolves a dataset name to its directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda name: str(root / name)


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_either_size(request):
    """Run a test once with the default configuration and once with ``LARGE_TABLE_CONF``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return awkward.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
