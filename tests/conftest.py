"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from sectorcast.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_folder

pytest.register_assert_rewrite("tests.support")

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/London",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def ahead(request):
    """Provide a function that runs all selected cases of a parametrized test concurrently.

    It submits ``check_fn(**params)`` for each case and returns the futures keyed by case name.
    Query planning dominates the runtime on small tables, so concurrent jobs finish much sooner.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_cases(test_fn, check_fn):
        cases = [item for item in request.session.items if item.function is test_fn]
        return {
            case.name: pool.submit(check_fn, **case.callspec.params) for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
