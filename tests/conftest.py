import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from caselake.session import build_session, session_settings
from caselake.storage.lake import Lake
from caselake.storage.location import Location
from caselake.storage.warehouse import Warehouse
from tests.builders import NO_BROADCAST
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_tables_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd tables"), rows=400)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def tiny_splits(spark) -> Iterator[None]:
    """Split each file scan into about 30 partitions to simulate very large files."""
    with session_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "30",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "the lake")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "the warehouse")
