"""Measure the cost of a block of code using Spark stage metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics set on exit: ``rows_read``, ``rows_shuffled`` and ``scans`` (input stages)."""
    context, metrics = spark._jsc.sc(), Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    jobs = map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["scans"] += stage.inputRecords() > 0
