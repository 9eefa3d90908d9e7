"""Shared pytest fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from tallyport.runtime import CHECKPOINT_SETTING, session_builder
from tallyport.sinks.warehouse import Warehouse
from tests import awkward
from tests.support import write_tables

# On small test datasets, the JVM's optimizing JIT compiler costs more time than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tallyport-tests")
        .master("local[4]")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
        )
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config(CHECKPOINT_SETTING, str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session", params=["sample_tables", "awkward_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def empty_shared_folder(monkeypatch, tmp_path) -> Path:
    """Redirect ``Steps`` checkpoints to an empty per-test directory and return its path."""
    monkeypatch.setattr("tallyport.steps.shared_folder", lambda spark: str(tmp_path))
    return tmp_path
