"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cargorisk.session import build_session
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.store import Store
from tests.awkward import build_edge_case_rows
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={tmp_dir}",
            # Use a large, fractional-hour UTC offset to check that no result depends on it.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the sample dataset with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), sample_dir, **build_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def dataset(spark, tmp_path_factory):
    """Return a factory that builds a new input ``Dataset`` from rows keyed by table name."""
    return lambda **rows: Dataset(
        spark, write_tables(tmp_path_factory.mktemp("input"), **rows)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))
