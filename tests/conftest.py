from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_TABLE_CONF, configured, write_database
from wardloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Tests run thousands of tiny queries, so compilation and plan string generation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["as_is", "as_if_huge"])
def at_any_size(request, spark):
    with configured(spark, LARGE_TABLE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def hospital() -> str:
    """Return the path to a realistic database with 40,000 appointments."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_hospital() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows) -> str:
    return write_database(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_database(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
