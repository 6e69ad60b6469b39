"""Shared fixtures for the Spark session and source table directories."""

import os
import sys

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_source_tables

# The tests run thousands of small, similar queries, so per-query overhead dominates the runtime.
LOW_OVERHEAD_CONF = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session that retries a failed task once, to mimic cluster retries.

    The session time zone observes daylight saving time, to catch time-zone-dependent results.
    """
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=LOW_OVERHEAD_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write tables that are empty except for saved views and a hand-off file with one blank line."""
    return write_source_tables(
        tmp_path_factory.mktemp("empty"),
        dashboard_views=generate_edge_case_rows()["dashboard_views"],
        handoff_json_lines=[
            {"line_id": 1, "file_name": "part-0.json", "json_text": ""}
        ],
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")
