"""Shared test fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import Stop, write_landing_tables
from tidemark.session import build_session
from tidemark.sources import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # With so few rows, zeroing default-sized memory pages takes longer than the queries themselves.
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write all input tables with nulls, duplicates, extreme ids and malformed payloads, and return the directory."""
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that simulates a crash after a table's rows are written but before they are committed.

    The crash occurs on the ``nth`` write to a path containing ``name``, and no later write commits.
    """

    @contextmanager
    def simulate_crash(name: str, nth: int = 1):
        create_marker = table.create_marker
        matched_paths = []

        def create_marker_or_fail(spark, path, *args):
            if name in path:
                matched_paths.append(path)
            if len(matched_paths) >= nth:
                raise Stop(path)
            create_marker(spark, path, *args)

        with monkeypatch.context() as patch:
            patch.setattr(table, "create_marker", create_marker_or_fail)
            yield
        assert (
            len(matched_paths) >= nth
        ), f"The run never reached write {nth} to {name}."

    return simulate_crash
