import os

import pytest

from fleetlake.session import build_session
from fleetlake.settings import EDGES_PER_TASK, MIN_SLICE_ROWS
from fleetlake.sources.lake import Lake
from tests.awkward import generate_edge_case_tables, write_tables

# Tests run each plan once, so the JVM's slower, optimizing JIT compiler would not pay off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with an unusual time zone and thresholds that split even small keys and graphs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "fleetlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            MIN_SLICE_ROWS.key: "12",
            EDGES_PER_TASK.key: "30",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def fleet_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_fleet_dir():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark):
    return Lake.temporary(spark)
