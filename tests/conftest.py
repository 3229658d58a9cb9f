"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from cadre.session import create_session
from tests import odd_tables, support

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xms1g"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="Compare whole queries on this folder under TEST_DATA_DIR, such as sf0.01, "
        "instead of on the smallest tables with odd rows added.",
    )


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "cadre-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone with daylight saving to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # On tiny tables the JVM would spend more time on JIT compilation than on execution.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, tables_root, tmp_path_factory):
    """Return the directory of input tables for end-to-end query tests."""
    dataset_name = request.config.getoption("--tables", None)
    if dataset_name:
        return str(tables_root / dataset_name)
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_tables.write(tables_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def database(data_dir):
    return support.connect_duckdb(data_dir)


@pytest.fixture
def folder(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def scratch(tmp_path_factory, monkeypatch):
    """Redirect the shared scratch folder to a per-test directory to inspect leftover files."""
    path = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr("cadre.sources.scratch.shared_folder", lambda spark: str(path))
    return path
