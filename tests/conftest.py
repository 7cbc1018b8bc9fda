"""Shared fixtures: one local SparkSession and the input feed directories used by the tests."""

import os

import pytest

from tests import odd_shop
from tillhouse.countries import default_aliases
from tillhouse.plans.refresh import refresh
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import get_spark_session, session_settings
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = get_spark_session("tillhouse tests", "local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def built(spark, medium_dir, tmp_path_factory):
    """Build all silver and gold tables from the medium feeds. Tests must not modify them."""
    warehouse = Warehouse(spark, medium_dir, str(tmp_path_factory.mktemp("built")))
    refresh(warehouse)
    return warehouse


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_shop.write_feeds(
        tmp_path_factory.mktemp("odd"), odd_shop.generate_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    feeds = dict.fromkeys(odd_shop.generate_feeds(), [])
    return odd_shop.write_feeds(tmp_path_factory.mktemp("empty"), feeds)


@pytest.fixture(scope="session")
def aliases(spark):
    return materialize(default_aliases(spark))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate production-sized lookup tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
