"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quoteloom.session import SHARED_FOLDER_SETTING, session_builder
from quoteloom.sources.store import QuoteStore
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session. Its time zone has DST gaps, to verify that results don't depend on the zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("quoteloom tests")
        .master(f"local[{os.environ.get('TEST_CPUS', '*')}]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config(SHARED_FOLDER_SETTING, str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its path."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> QuoteStore:
    """Return an empty store."""
    return QuoteStore.at(spark, str(tmp_path / "store"))


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def any_folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
