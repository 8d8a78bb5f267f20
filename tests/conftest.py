"""Shared Spark session and warehouse fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stampbook.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.tables import LARGE_SCALE_SETTINGS, session_settings, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("stampbook tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(), files_per_table=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a warehouse from the given rows per table and returns its path."""
    return lambda **tables: write_warehouse(tmp_path_factory.mktemp("tables"), tables)
