"""Collect Spark job counts and shuffle, output and memory metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    writers_memory: int = 0
    most_tasks: int = 0
    last_stage_rows: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the jobs started in the block. Values are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics.jobs = len(job_ids)
    attempts = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in attempts)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in attempts)
    metrics.written_bytes = sum(stage.outputBytes() for stage in attempts)
    if attempts:
        largest_write_stage = max(attempts, key=lambda stage: stage.outputRecords())
        metrics.writers_memory = largest_write_stage.peakExecutionMemory()
        metrics.most_tasks = max(stage.numTasks() for stage in attempts)
        metrics.last_stage_rows = status_store.lastStageAttempt(
            max(stage_ids)
        ).shuffleReadRecords()
