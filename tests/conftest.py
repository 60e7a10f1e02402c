"""Shared fixtures for the Spark session and the input table folders."""

import os
from contextlib import contextmanager

import pyarrow as pa
import pytest
from candlehouse.runtime import build_session
from candlehouse.sources.stores import Staging, Warehouse
from candlehouse.sources.table import Table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def planned_as_large(spark):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def staging(spark, tmp_path):
    return Staging(spark, str(tmp_path / "staging"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def failing_writes(monkeypatch):
    """Return a context manager that makes every write to the given table fail before it starts."""
    original_write = Table._write

    @contextmanager
    def fail_writes_to(target_table):
        def patched_write(table, *args):
            if table.path == target_table.path:
                raise OSError("storage is down")
            return original_write(table, *args)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", patched_write)
            yield

    return fail_writes_to


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
