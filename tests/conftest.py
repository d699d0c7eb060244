"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.operators.skew import HOT_KEY_ROWS_SETTING
from shoptrail.runtime import SHARED_FOLDER_SETTING, build_session, session_settings
from shoptrail.sources.storage import StoragePath
from tests import awkward, five_sessions
from tests.building import write_data_dir

# Thousands of tiny queries run faster with a compact heap and the optimising JIT compiler disabled.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xms1g",
    "-Xmn512m",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:TieredStopAtLevel=1",
    # Without its native library, Hadoop starts a process for every file that it creates.
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        SHARED_FOLDER_SETTING: str(temp_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.stage.maxConsecutiveAttempts": "50",
    }
    session = build_session("shoptrail-tests", settings)
    # Checksum files would double the number of files that the tests create.
    file_system = getattr(session._jvm, "org.apache.hadoop.fs.FileSystem")
    file_system.getLocal(session._jsc.hadoopConfiguration()).setWriteChecksum(False)
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample of about 10,000 realistic deliveries."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a sample of about 100,000 deliveries, enough to measure model accuracy."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def five_sessions_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("five_sessions"), **five_sessions.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> StoragePath:
    return StoragePath(spark, str(tmp_path))


@pytest.fixture
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle partitions, since each streaming partition opens and commits a state store."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def small_keys_are_hot(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        yield
