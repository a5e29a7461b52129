"""Shared fixtures, including a single local Spark session configured to expose hidden assumptions."""

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from airtally.operators.skew import HOT_KEY_ROWS_CONF
from airtally.session import STARTUP_SETTINGS, session_settings
from airtally.tables.jdbc import JdbcConfig
from airtally.tables.warehouse import FolderWarehouse, SqlWarehouse, Warehouse
from tests.samples import FakeTopic, write_edge_case_dataset

pytest.register_assert_rewrite("tests.compare")

# These settings only speed up the suite, in which one JVM has to plan and compile thousands of small jobs.
TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*, 2]")
        .config(map=STARTUP_SETTINGS)
        .config(map=TEST_SPARK_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # Use a zone with a half-hour UTC offset and DST to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_input_plans(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and lower the hot-key threshold so that small inputs trigger skew handling."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_CONF: "80"}
    ):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with many ties, window-boundary values, nulls and duplicates."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def storage(tmp_path: Path) -> str:
    """Return a storage path that does not exist yet."""
    return str(tmp_path / "storage")


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> FakeTopic:
    """Return an empty fake topic."""
    return FakeTopic(spark, tmp_path / "inbox")


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> JdbcConfig:
    """Configure a fresh in-memory Derby database, embedded in the driver JVM so that no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcConfig(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", text_type="VARCHAR(2000)"
    )


@pytest.fixture(params=["folder", "database"])
def warehouse(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path: Path
) -> Warehouse:
    """Return an empty warehouse, parametrized over both backends."""
    if request.param == "folder":
        return FolderWarehouse(spark, str(tmp_path / "tables"))
    return SqlWarehouse(request.getfixturevalue("database"))
