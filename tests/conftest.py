"""Shared local Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from eventmill.session import build_session
from eventmill.sources.workspace import Workspace
from tests import rough_data
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Jobs must not depend on the session time zone, so use one with a half-hour UTC offset
        # and a DST transition within the test data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("eventmill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-scale plans."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def typical_data():
    """Return the path to a dataset with a typical mix of clean and dirty rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_data_dir(tmp_path_factory):
    """Write a small edge-case dataset of mostly ties, nulls, duplicates and boundary values."""
    return write_dataset(tmp_path_factory.mktemp("rough"), **rough_data.tables(seed=7))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "rough", "empty"])
def data_dir(request):
    """Parametrize over all three datasets, using cluster-like plans for the edge-case one."""
    if request.param == "rough":
        request.getfixturevalue("cluster_like")
        return request.getfixturevalue("rough_data_dir")
    return request.getfixturevalue(f"{request.param}_data")
