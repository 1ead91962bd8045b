"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.session import SESSION_SETTINGS
from footfall.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.building import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        # A large UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch_dir}")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory, data_dir: Path) -> str:
    """Write a copy of the smallest snapshot with added edge-case rows for every rule."""
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    return write_snapshot(
        snapshot_dir, data_dir / "sf0.001", **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot in which every table is empty."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Open an empty warehouse in a directory whose name requires URI escaping."""
    return Warehouse.open(spark, "sandbox", FOOTFALL_ROOT=str(tmp_path / "ware house"))
