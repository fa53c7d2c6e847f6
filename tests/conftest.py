"""One local Spark session for all tests, and the data folders that queries are tested on."""

import os
from pathlib import Path

import pytest

from closecall.operators.skew import GROUP_LIMIT_CONF_KEY
from closecall.session import build_session
from closecall.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.support import settings, write_data_dir


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder inside TEST_DATA_DIR that queries are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("closecall-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set")
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def tiny_groups(spark):
    """Treat any key with more than a few rows as a hot key, and disable AQE coalescing so its segments stay separate."""
    with settings(
        spark,
        {
            GROUP_LIMIT_CONF_KEY: "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("messy"), **generate_messy_tables())
