import os
from pathlib import Path

import pytest

from rowloom.session import build_session
from rowloom.sources.targets import Target
from tests.registers import make_edge_case_tables, write_register


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("rowloom-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, tmp_path / "target")


@pytest.fixture(scope="session")
def awkward_register(spark, tmp_path_factory) -> Path:
    return write_register(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_register(spark, tmp_path_factory) -> Path:
    return write_register(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_register(data_root) -> Path:
    return data_root / "sf0.01"
