"""Shared fixtures for the Spark session and test data directories."""

import pytest

from evenkeel.lake import Lake
from evenkeel.plans.settings import BROADCAST_BYTES, SLICE_ROWS, overridden
from evenkeel.session import build_session
from evenkeel.sources.data_folder import load
from tests import awkward
from tests.support import get_test_data_dir, write_data_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def transactions(spark, awkward_dir):
    return load(spark, awkward_dir, "raw_transactions")


@pytest.fixture
def customers(spark, awkward_dir):
    return load(spark, awkward_dir, "raw_customers")


@pytest.fixture
def path(tmp_path):
    """Return a temporary table path that does not exist yet."""
    return str(tmp_path / "table")


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def large_data_plans(spark):
    """Force large-table query plans (no broadcast joins, groups split into slices) in a time zone with DST."""
    settings = {
        BROADCAST_BYTES: -1,
        SLICE_ROWS: 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": 32,
    }
    with overridden(spark, settings):
        yield
