from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from landfall import limits
from landfall.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.support import sample_folder

# Tests run many short jobs, for which the JVM's optimising compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Force large-table query plans on small data: no broadcasts, many hot keys and buckets."""
    configure(limits.BROADCAST_BYTES_SETTING, 0)
    configure(limits.KEY_ROWS_SETTING, 8)
    configure(limits.BUCKET_ROWS_SETTING, 80)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(params=["small", "huge"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with both small-table and large-table query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="module")
def finished_cases() -> dict[str, Future]:
    return {}


@pytest.fixture
def with_siblings(
    request: pytest.FixtureRequest, finished_cases: dict[str, Future]
) -> Callable:
    """Return a runner that calls a function with the current test case's parameters.

    Small Spark jobs spend most of their time waiting, so the first case of a parametrised test
    runs all selected cases in a thread pool. Each case then reports its own result.
    """

    def run_case(test_fn: Callable) -> None:
        if request.node.name not in finished_cases:
            with ThreadPoolExecutor(5) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        finished_cases[case.name] = pool.submit(
                            test_fn, **case.callspec.params
                        )
        finished_cases[request.node.name].result()

    return run_case


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
