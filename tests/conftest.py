"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tailrace.session import build_session
from tailrace.sources.parquet import ParquetWarehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tailrace-tests",
        # Retry a failed task once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    """Return the directory of the sample, edge-case or empty dataset."""
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_dataset(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))
