"""Shared fixtures: a single Spark session and the input datasets for end-to-end job tests."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from lodgewatch import jobs
from lodgewatch.session import session_builder
from tests.awkward import generate_edge_case_tables, generate_dense_tables
from tests.comparison import Result, physical_plan
from tests.recorder import PlanRecorder
from tests.tables import write_tables
from tests.worked import make_worked_example_tables

MAX_CONCURRENT_JOBS = 5

SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    # Tests run many small plans once each, so the optimising JIT compiler (C2) would never pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run one test that uses `result` first to start the background jobs, and the others that wait on them last."""
    job_tests = [item for item in items if "result" in item.fixturenames]
    items[:] = [
        *job_tests[:1],
        *(item for item in items if item not in job_tests),
        *job_tests[1:],
    ]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("tests").master("local[*]").config(map=SETTINGS).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    # Observing metrics makes the session non-serialisable, so any job that captures it in a task closure will fail.
    session.range(1).observe(Observation(), F.count("*")).collect()
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str | None:
    base_dir = os.environ.get("TEST_DATA_DIR")
    return base_dir and str(Path(base_dir, name))


def _require_data_dir(data_dir: str | None) -> str:
    return data_dir or pytest.skip("TEST_DATA_DIR does not name the sample tables")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _require_data_dir(_get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _require_data_dir(_get_sample_data_dir("sf0.1"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str | None]:
    """Map dataset names to directories: synthetic (edge case, dense, worked example, empty) and optional samples."""
    synthetic_datasets = {
        "awkward": generate_edge_case_tables(),
        "crowded": generate_dense_tables(),
        "worked": make_worked_example_tables(),
        "empty": {},
    }
    synthetic_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in synthetic_datasets.items()
    }
    return synthetic_dirs | {
        "sample": _get_sample_data_dir("sf0.01"),
        "large_sample": _get_sample_data_dir("sf0.1"),
    }


@pytest.fixture(scope="session")
def job_runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dirs: dict[str, str | None],
) -> Iterator[dict[tuple[str, str], Future[Result]]]:
    """Submit each job run that the selected tests need, once. A small job uses one core, so several run at a time."""

    def run_job(job: str, data: str) -> Result:
        with recorder.recording(data == "awkward") as plans:
            result_df = getattr(jobs, job)(spark, data_dirs[data])
            return Result(
                result_df.dtypes, result_df.collect(), physical_plan(result_df), plans
            )

    test_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    run_keys = dict.fromkeys(
        (params["job"], params["data"])
        for params in test_params
        if data_dirs[params["data"]]
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        recorder = PlanRecorder(spark, monkeypatch)
        pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        yield {key: pool.submit(run_job, *key) for key in run_keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    job_runs: dict[tuple[str, str], Future[Result]], job: str, data: str, data_dir: str
) -> Result:
    """Return the output of entry point `job` on dataset `data`. The test must parametrize both."""
    return job_runs[job, data].result()


@pytest.fixture
def data_dir(data_dirs: dict[str, str | None], data: str) -> str:
    return _require_data_dir(data_dirs[data])
