"""Shared fixtures for the Spark session and sample data directories."""

import os
from pathlib import Path

import pytest

from keelson.session import build_session
from keelson.sources.store import Store
from tests.odd_rows import write_with_edge_cases


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with daylight saving, to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.fallback": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample data."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    """Return the path to a sample fleet of four ships."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Return the path to a sample fleet of about forty ships, with edge-case rows added to every table."""
    fleet_dir = tmp_path_factory.mktemp("fleet")
    write_with_edge_cases(samples / "sf0.01", fleet_dir)
    return str(fleet_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as a large table would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
