"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward_registry import write_edge_case_registry
from trialhouse import Warehouse
from trialhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Return the path to the sample tables with extra nulls and duplicates."""
    if not (data_root / "odd").exists():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_registry(
        tmp_path_factory.mktemp("awkward"), records=400, seed=1
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_edge_case_registry(tmp_path_factory.mktemp("empty"), records=0, seed=1)


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request) -> str:
    """Parametrize a test over the sample, edge-case and empty staging folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
