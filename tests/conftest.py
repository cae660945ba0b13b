"""Shared fixtures, including a local Spark session and the edge-case tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricedock.session import CHECKPOINT_SETTING, build_session
from pricedock.sinks.warehouse import Warehouse
from tests.brute_force import ExpectedResults
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.small_landing import SmallLanding


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides session settings, and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def landed(spark, tmp_path) -> SmallLanding:
    return SmallLanding(spark, tmp_path / "landing")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=0).tables
    )


@pytest.fixture(scope="session")
def odd_expected(odd_folder) -> ExpectedResults:
    return ExpectedResults(odd_folder)


@pytest.fixture(scope="session", params=["odd", "sample"])
def folder(request) -> str:
    """Return the input directory, parametrized over the edge-case and sample tables."""
    if request.param == "odd":
        return request.getfixturevalue("odd_folder")
    return str(request.getfixturevalue("data_dir") / "sf0.01")


@pytest.fixture(scope="session")
def expected(folder) -> ExpectedResults:
    return ExpectedResults(folder)
