import os
import uuid

import pytest

from shoplake.session import build_session
from tests import odd_shop
from tests.support import Shop


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that serves as the sample shop",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request):
    """Return the generated sample dataset."""
    return Shop(
        os.path.join(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Create a small dataset of edge-case values."""
    return Shop.create(tmp_path_factory.mktemp("odd"), **odd_shop.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Shop.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_shop(tmp_path_factory):
    """Return a factory that writes the given rows to a data directory. Omitted tables are empty."""
    return lambda **tables: Shop.create(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def new_name():
    """Return a factory for unique database names."""
    return lambda: f"shop_{uuid.uuid4().hex}"


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
