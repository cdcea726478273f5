import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.helpers import LARGE_TABLE_SETTINGS, settings
from tests.odd_tables import write_edge_case_tables
from tiergate.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session with task retries and a DST time zone, which must not affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    session = build_session("tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "destination")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the code paths for large, skewed tables: no broadcasts and a low hot-key threshold."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, outcomes) -> Callable[[Callable[[str], None]], None]:
    """Run a check concurrently for all selected cases of a test parametrized by ``name``.

    Small Spark jobs spend most of their time waiting, so concurrency greatly reduces the runtime.
    Each case still passes or fails as a separate test.
    """
    test_func = request.function
    cases = (item for item in request.session.items if item.function is test_func)

    def run_concurrently(check: Callable[[str], None]) -> None:
        if test_func not in outcomes:
            with ThreadPoolExecutor(6) as pool:
                names = (case.callspec.params["name"] for case in cases)
                outcomes[test_func] = {name: pool.submit(check, name) for name in names}
        outcomes[test_func][request.node.callspec.params["name"]].result()

    return run_concurrently
