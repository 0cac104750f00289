import os
from pathlib import Path

import pytest

from tests.faults import force_partitions
from tests.odd_tables import make_edge_case_tables
from tests.samples import write_export
from tracklode.session import get_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to catch code that assumes a UTC session.
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Path:
    return write_export(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "odd", "empty"])
def export(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    with force_partitions(spark, 8):
        yield
