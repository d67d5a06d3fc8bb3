"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from docketry import storage
from docketry.schemas import REPORT_FIELDS
from docketry.session import get_or_create_session
from docketry.sinks.warehouse import Warehouse
from docketry.storage import discard_scratch
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    get_executed_plan,
    settings,
    write_data_dir,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "docketry-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with a large UTC offset and daylight saving, so every test also checks time zone independence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    discard_scratch(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory of empty tables, except for the field catalog, which is required to read a report."""
    catalog = [{"field_id": "1", "field_label": "Request ID"}]
    return write_data_dir(tmp_path_factory.mktemp("empty"), {REPORT_FIELDS: catalog})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def steps(monkeypatch) -> list[str]:
    """Capture the physical plan of every scratch table written during the test."""
    plans = []
    original_write_and_read = storage._write_and_read

    def record_plan_and_write(rows, path):
        plans.append(get_executed_plan(rows))
        return original_write_and_read(rows, path)

    monkeypatch.setattr(storage, "_write_and_read", record_plan_and_write)
    return plans


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        yield
