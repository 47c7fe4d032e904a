import os

import pytest
from pyspark.sql import SparkSession

from ridgeline.catalog import QUERIES
from ridgeline.runtime.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from tests.awkward import write_edge_case_tables
from tests.compare import to_sorted_tuples
from tests.documents import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many short jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session(f"local[{os.environ.get('TEST_CORES', '*')}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with thresholds so low that small tables use the large-table code paths."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "12")
    session.conf.set(MAX_BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both the default session and the low-threshold `strained` session."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(spark, tmp_path):
    """Provide a helper that runs a query on the given data, selects columns and sorts the rows."""

    def run_query(name, *archive, feed=(), files=None, columns="*"):
        df = QUERIES[name](spark, write_tables(tmp_path, archive, feed, files))
        return to_sorted_tuples(df.select(*columns.split()))

    return run_query
