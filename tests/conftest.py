"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assayer.session import build_session
from assayer.sizes import SMALL_TABLE_SETTING
from tests.odd_tables import write_edge_case_tables

# Disable small-table optimisations, automatic broadcast joins and shuffle partition coalescing.
LARGE_TABLE_SETTINGS = {
    SMALL_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session whose Python workers cannot import the package, as on a cluster."""
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force operators to use their large-table code paths."""
    for key, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_TABLE_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture
def setting(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, int], None]:
    """Return a function that sets a Spark config value for the duration of the test."""

    def set_conf(key: str, value: int) -> None:
        request.addfinalizer(lambda: spark.conf.unset(key))
        spark.conf.set(key, value)

    return set_conf


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing one dataset per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with edge-case rows and hot keys covering a third of their table."""
    data_dir = tmp_path_factory.mktemp("data")
    write_edge_case_tables(data_root / "sf0.01", data_dir)
    return str(data_dir)
