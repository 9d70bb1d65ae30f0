"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from featuresweep.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Root directory of the sample datasets. Tests that need it are skipped if ``TEST_DATA_DIR`` is unset."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the folder of sample tables"
    )


@pytest.fixture(scope="session")
def sample_dir(samples):
    """Directory of the smallest sample dataset."""
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables containing edge-case rows."""
    return odd_tables.write(odd_tables.build_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which all tables except the descriptor table are empty."""
    tables = {
        name: table if name == "descriptor_lines" else table[:0]
        for name, table in odd_tables.build_tables().items()
    }
    return odd_tables.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def untrained_dir(tmp_path_factory):
    """Directory of edge-case tables with no training records."""
    return odd_tables.write(
        odd_tables.without_training(odd_tables.build_tables()),
        tmp_path_factory.mktemp("untrained"),
    )


@pytest.fixture(scope="session")
def one_class_dir(tmp_path_factory):
    """Directory of edge-case tables whose training records all have the same class."""
    return odd_tables.write(
        odd_tables.with_one_class(odd_tables.build_tables()),
        tmp_path_factory.mktemp("one_class"),
    )


@pytest.fixture
def data_dir(request):
    """Data directory selected through indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def everything_is_large(monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-data code paths."""
    monkeypatch.setattr("featuresweep.operators.running.SLICE_ROWS", 7)
    monkeypatch.setattr("featuresweep.operators.sizing.BROADCAST_BYTES", -1)
    monkeypatch.setattr("featuresweep.operators.categories.MAX_INLINE_CATEGORIES", 0)
