"""Fault injection to verify, on real data and storage, that the landing job survives a crash."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from hubloom.sources.topics import Pacing, Topic
from hubloom.streaming.batches import BatchTransaction
from hubloom.streaming.landing import LandingJob


class _CrashingJob(LandingJob):
    """Landing job that fails after a batch's files are written but before they are committed."""

    stop_at_batch = 1
    stopped = False

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        super().apply(rows, batch)
        if batch.id == self.stop_at_batch:
            self.stopped = True
            raise InterruptedError("planned stop of the recovery drill")


def simulate_landing_restart(
    spark: SparkSession, topic: Topic, config: Pacing, root: str
) -> None:
    """Land a topic in three runs: one that crashes, one that recovers, and one with no new data."""
    crashing_job = _CrashingJob(spark, root)
    try:
        crashing_job.drain(topic, config)
    except StreamingQueryException:
        if not crashing_job.stopped:
            raise
    LandingJob(spark, root).drain(topic, config)
    LandingJob(spark, root).drain(topic, config)
