"""Spark session setup, configuration and shared storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES_SETTING = "spark.shoptrail.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
TASK_BYTES_SETTING = "spark.shoptrail.taskBytes"
DEFAULT_TASK_BYTES = 64 * 1024 * 1024

# Whole-stage codegen for full event rows exceeds the JVM's 8000-byte JIT limit per method. With
# this setting, Spark falls back to per-operator code that is small enough to be JIT-compiled.
WIDE_ROW_TUNING = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(
    app_name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Master, memory and partition counts are left to the cluster."""
    config = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Every micro-batch runs the same few queries, so share the codegen cache across jobs.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        **WIDE_ROW_TUNING,
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for shuffles not sized by adaptive query execution.

    Uses ``spark.sql.shuffle.partitions`` if set, otherwise Spark's default parallelism.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def get_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the partition count for data with an in-memory size of ``size_bytes``.

    Uses ``get_parallelism``, increased as needed to keep each partition within
    ``spark.shoptrail.taskBytes``.
    """
    max_task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    return max(get_parallelism(spark), math.ceil(size_bytes / max_task_bytes))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may go without the setting.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shoptrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/shoptrail/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's size as JSON is at most ``spark.shoptrail.broadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits; otherwise the join shuffles."""
    return broadcast(df) if fits_broadcast(df) else df


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]
