import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone far from UTC, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a function concurrently for each ``job_name`` in the module's selected tests, and return futures by name.

    Query planning dominates the runtime on small inputs, so running jobs concurrently makes the suite much faster.
    """
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    job_names = dict.fromkeys(
        test.callspec.params["job_name"]
        for test in selected_tests
        if "job_name" in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield lambda fn: {name: pool.submit(fn, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def network_tables() -> str:
    """Return the path to one month of data for a small bus network."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on tables containing only the given ``pings``, ``records``, ``series`` or ``features``."""
    return lambda job, **rows: job(
        spark, samples.write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )
