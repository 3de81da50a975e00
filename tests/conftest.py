import pytest

from rinkhouse.operators.ordered import HOT_KEY_ROWS_SETTING
from rinkhouse.session import overriding, start_session
from rinkhouse.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            # The tests run thousands of tiny queries, which don't benefit from a large heap or costly JIT compilation.
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time to verify that results don't depend on it.
            "spark.sql.session.timeZone": "America/Toronto",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over typical, edge-case and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.empty(spark)


@pytest.fixture
def as_if_large(spark):
    """Exercise large-table code paths on small data by splitting hot keys and disabling automatic broadcast joins."""
    with overriding(
        spark, {HOT_KEY_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
