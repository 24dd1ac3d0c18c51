import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hubloom.runtime import build_session
from tests.awkward_tables import generate_edge_case_rows, write_tables

_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Tests that count jobs and shuffled rows need their stage metrics to be retained.
    "spark.ui.retainedStages": "5000",
    # Use a time zone with DST to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # The inputs are tiny, so code generation takes far longer than query execution.
    "spark.sql.codegen.wholeStage": "false",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("hubloom-tests", _SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )
