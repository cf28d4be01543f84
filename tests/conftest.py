import os

import pytest

from basketmine.execution import (
    MAX_BROADCAST_BYTES,
    MAX_INLINE_ITEMS,
    MAX_ROWS_PER_KEY,
    MAX_TASK_ITEMS,
)
from basketmine.session import build_session
from tests.odd_warehouse import EdgeCaseRowGenerator, write_warehouse

pytest.register_assert_rewrite("tests.comparison", "tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Fail on codegen compilation errors instead of silently falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny stages, so code compilation dominates the runtime.
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
        ),
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 warehouses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the warehouses")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Override Spark session configs for one test."""
    changed_keys = []

    def set_conf(settings):
        for key, value in settings.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["within_limits", "beyond_limits"])
def any_plan(request, configure):
    """Run a test with default limits, then with limits low enough to force the large-data plans."""
    if request.param == "beyond_limits":
        limits = {
            MAX_BROADCAST_BYTES: -1,
            MAX_INLINE_ITEMS: 2,
            MAX_TASK_ITEMS: 40,
            MAX_ROWS_PER_KEY: 10,
        }
        configure({limit.key: value for limit, value in limits.items()})


@pytest.fixture(scope="session")
def odd_tables():
    return EdgeCaseRowGenerator(1).tables()


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_tables, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("odd"), odd_tables)
