"""Shared pytest fixtures."""

import os

import pytest

from ledgerloom import Warehouse, build_session
from ledgerloom.operators import ordered
from ledgerloom.scratch import release_scratch

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Results must not depend on the time zone, so the tests run in one with daylight saving time.
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def thin_slices(monkeypatch):
    """Reduce the slice size for ordered groups so that small inputs span many slices."""
    monkeypatch.setattr(ordered, "SLICE_ROWS", 4)
