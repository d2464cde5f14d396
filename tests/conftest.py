import os

import pytest

from vacancylake.jobs.setup import init_warehouse
from vacancylake.session import build_session
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a large UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "spark_without_broadcasts"])
def either_spark(request):
    """Run a test with and without automatic broadcast joins to cover the small- and large-table code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def landing(spark, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path / "landing"))
    landing_zone.create()
    return landing_zone


@pytest.fixture
def warehouse(spark, tmp_path):
    empty_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    init_warehouse(empty_warehouse)
    return empty_warehouse
