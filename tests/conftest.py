import pytest

from skiprank.plans.scratch import scratch_scope
from skiprank.session import build_session
from tests import odd_tables, support


@pytest.fixture(scope="session")
def session():
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture(params=["small-data-plans", "large-data-plans"])
def any_plan(request, spark):
    """Run a test with the default plans, then with the plans for hot keys and large joins."""
    overrides = (
        support.LARGE_DATA_SETTINGS if request.param == "large-data-plans" else {}
    )
    with support.settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def tables():
    return support.data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    return support.data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))
