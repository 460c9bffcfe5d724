import os

import pytest

from logweir.session import build_session
from tests.builders import write_tables
from tests.hostile_data import generate_edge_case_tables


def pytest_addoption(parser):
    parser.addoption("--seed", type=int, default=1, help="seed of the hostile data set")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone with DST and a half-hour offset, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, pytestconfig):
    return write_tables(
        tmp_path_factory.mktemp("hostile"),
        files=3,
        **generate_edge_case_tables(pytestconfig.option.seed),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
