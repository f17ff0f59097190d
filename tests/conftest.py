"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from logloom.operators.ordered import SLICE_ROWS_KEY
from logloom.session import build_session
from tests import crowded

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def crowded_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return crowded.write_tables(tmp_path_factory.mktemp("crowded"), requests=800)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return crowded.write_tables(tmp_path_factory.mktemp("empty"), requests=0)


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Force the ordered operators to split even small groups across many tasks."""
    spark.conf.set(SLICE_ROWS_KEY, "7")
    yield
    spark.conf.unset(SLICE_ROWS_KEY)
