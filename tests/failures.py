"""Fault injection helpers for tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from threading import Event, Thread

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from shoptrail.streaming.jobs import StreamJob


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly discard all shuffle output to simulate losing every executor.

    The interval grows exponentially so that every job eventually completes.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = Event()

    def discard_shuffle_output() -> None:
        interval_seconds = 0.2
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
            interval_seconds *= 1.2

    thread = Thread(target=discard_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def crash_after_writing(job: StreamJob) -> None:
    """Write the job's next batch and fail before Spark commits it, forcing a replay on restart."""

    def write_then_fail(batch: DataFrame, batch_id: int) -> None:
        job.write_batch(batch, batch_id)
        raise OSError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, write_batch=write_then_fail).drain()
