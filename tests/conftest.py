import os

import pytest

from gaugelake.session import build_session
from gaugelake.sources.lake import Lake, LakeSettings
from gaugelake.sources.table import Table
from tests import sample_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        # The tests run many short queries once each, so the optimizing JIT compiler would only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, so tests can simulate failures such as executor loss.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the sample directory with extra nulls and duplicates, falling back to the small dataset."""
    return get_sample_dir("odd" if os.path.isdir(get_sample_dir("odd")) else "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), sample_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return sample_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path):
    """Create an empty lake whose path requires URI escaping."""
    return Lake(
        spark, LakeSettings(str(tmp_path / "a lake+1"), namespace=tmp_path.name.lower())
    )


@pytest.fixture
def new_table(spark, tmp_path_factory):
    return lambda schema: Table(spark, str(tmp_path_factory.mktemp("table")), schema)
