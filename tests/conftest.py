from __future__ import annotations

import os
from pathlib import Path

import pytest

from candleodds.session import build_session
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import INPUT_TABLES
from tests.building import LARGE_INPUT_SETTINGS, write_dirty_copy, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_tables(tables, tmp_path_factory) -> Path:
    return write_dirty_copy(tables / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def data(spark, tables) -> Dataset:
    return Dataset(spark, tables / "sf0.001")


@pytest.fixture
def landing(spark, tmp_path) -> Dataset:
    """Return a dataset with an empty landing directory for each input table."""
    for table in INPUT_TABLES:
        (tmp_path / "landing" / f"{table}.parquet").mkdir(parents=True)
    return Dataset(spark, tmp_path / "landing")


@pytest.fixture
def out(spark, tmp_path) -> Outputs:
    return Outputs(spark, tmp_path / "out")


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request, spark):
    """Run a test twice: with the query plans for small inputs and with those for large, skewed inputs."""
    with settings(spark, LARGE_INPUT_SETTINGS if request.param == "as_if_huge" else {}):
        yield
