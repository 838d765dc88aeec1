"""Shared fixtures for the Spark session, test data directories and job results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelfprice.jobs import JOBS
from shelfprice.session import session_builder
from shelfprice.workspace import materialize
from tests import chains
from tests.support import Outcome, assert_scalable, open_duckdb_session


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("shelfprice-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a zone far from UTC with daylight saving to verify results are time zone independent.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _LazyDataFolders(dict):
    """Resolves the sample path lazily, so tests on generated data do not need TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / {"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: a realistic sample, generated dirty data, and empty tables."""
    return _LazyDataFolders(
        messy=chains.write_tables(
            tmp_path_factory.mktemp("messy"), chains.generate_dirty_tables()
        ),
        empty=chains.write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="session", autouse=True)
def checked_writes():
    """Run ``assert_scalable`` on the plan of every Parquet write, including intermediate tables."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def started_jobs(request, spark, folders):
    """Submit every (job, folder) pair that the selected tests need to a thread pool.

    Query planning dominates on tables this small, so running the jobs concurrently saves minutes.
    """

    def run_job(job: str, folder: str) -> Outcome:
        return Outcome.of(JOBS[job](spark, folders[folder]))

    outcome_tests = [
        item for item in request.session.items if "outcome" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (i.callspec.params["job"], i.callspec.params["folder"]) for i in outcome_tests
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_jobs, job, folder) -> Outcome:
    """Return the result for the test's job and folder; see ``support.parametrize_jobs``."""
    return started_jobs[job, folder].result()


@pytest.fixture
def database(folders, folder):
    """Yield a DuckDB connection over the test's data directory."""
    with open_duckdb_session(folders[folder]) as connection:
        yield connection
