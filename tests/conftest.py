from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from dealsift.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a time zone deliberately far from UTC, since no result may depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedStages": "300",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with populated config tables (models, rules and templates) and empty data tables."""
    tables = {
        name: rows if name in awkward_tables.CONFIG_TABLES else []
        for name, rows in awkward_tables.build_tables().items()
    }
    return awkward_tables.write_tables(tmp_path_factory.mktemp("empty"), tables)
