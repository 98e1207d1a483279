"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foliomill import RefinedTable, build_session
from foliomill.workspace import unique_name
from tests.hostile import write_tables

# Generated code from thousands of small jobs overflows the JVM's default code cache.
_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
# Hadoop spawns a chmod process for every local file it writes.
_VFORK_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session that writes only under pytest's temporary directory."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} {_VFORK_JVM_OPTION}",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return a directory of sample tables large enough for estimation and model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of small tables with many nulls, duplicates, ties and malformed values."""
    return write_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> RefinedTable:
    """Return a new refined table located at ``tmp_path / "refined"``."""
    return RefinedTable(spark, str(tmp_path / "refined"), unique_name("refined"))
