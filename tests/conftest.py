import os

import pytest

from staymart.session import build_session
from tests.support import CLUSTER_PLAN_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(params=["small plans", "cluster plans"])
def either_plan(request, spark):
    """Run a test twice: with the query plans for small tables and for very large ones."""
    with settings(spark, CLUSTER_PLAN_CONF if request.param == "cluster plans" else {}):
        yield


@pytest.fixture
def cluster_plans(spark):
    with settings(spark, CLUSTER_PLAN_CONF):
        yield


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that a test can inspect the row distribution."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=["sample_market", "dirty_market", "empty_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_market() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
