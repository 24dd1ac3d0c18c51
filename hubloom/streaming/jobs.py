"""Base classes for streaming jobs that write each micro-batch exactly once."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hubloom.runtime import clone_session
from hubloom.sources import files
from hubloom.sources.increments import IncrementStore, Receipt
from hubloom.sources.topics import FolderTopic, Pacing, Topic
from hubloom.streaming.batches import BatchTransaction

logger = logging.getLogger(__name__)

# Use RocksDB with changelog checkpointing to keep state on executor disks instead of the JVM heap.
_STREAM_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class TopicJob(ABC):
    """A job that consumes a topic from the earliest offset and resumes from its checkpoint.

    Attributes:
        root: the output directory.
        progress: the checkpoint directory for offsets and state; by default inside ``root``.
        pacing: the micro-batch config that the job was last started with.
        parts_per_merge: how many per-batch parts of a table are compacted into one, to keep reads
            fast. The commit log is compacted at the same interval, to keep startup fast.
    """

    output_mode = "append"
    parts_per_merge = 100
    settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, root: str, progress: str | None = None):
        self.spark = spark
        self.root = root
        self.progress = progress or f"{root}/_progress"
        self.store = IncrementStore(spark, root)
        self.pacing = Pacing()

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Transform the message stream into the stream that :meth:`process` receives."""

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last completed batch."""

    def start(
        self, topic: Topic, batch_config: Pacing, *, until_drained: bool = False
    ) -> StreamingQuery:
        """Start the job in the background."""
        if self.store.receipts() and not files.exists(
            self.spark, f"{self.progress}/offsets"
        ):
            raise ValueError(
                f"{self.root} was filled with other progress than {self.progress}"
            )
        self.pacing = batch_config
        settings = _STREAM_SETTINGS | self.settings
        if batch_config.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(
                batch_config.state_partitions
            )
        stream = self.prepare(
            topic.stream(clone_session(self.spark, settings), batch_config)
        )
        writer = (
            stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.progress)
            .foreachBatch(self.process)
        )
        return (writer.trigger(availableNow=True) if until_drained else writer).start()

    def drain(self, topic: Topic, batch_config: Pacing) -> None:
        """Process all available messages, then return."""
        _await_and_stop(self.start(topic, batch_config, until_drained=True))

    def run(
        self, topic: Topic, batch_config: Pacing, seconds: float | None = None
    ) -> None:
        """Consume the topic until interrupted, or for ``seconds``, then drain remaining messages.

        A full batch triggers immediately, and a partial batch after the maximum wait time. Spark's
        Kafka source supports this natively. The file source does not, so its query is started
        whenever a batch is due.
        """
        try:
            if isinstance(topic, FolderTopic):
                for _ in topic.due_batches(self.spark, batch_config, seconds):
                    self.drain(topic, batch_config)
            else:
                _await_and_stop(self.start(topic, batch_config), seconds)
        except KeyboardInterrupt:
            logger.info("interrupted; flushing the remaining messages")
        self.drain(topic, batch_config)


def _await_and_stop(query: StreamingQuery, seconds: float | None = None) -> None:
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()


class IncrementalJob(TopicJob):
    """A job that commits each batch as an increment of its store, making replays idempotent."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        """Write the changes resulting from the batch's ``rows``."""

    def summary(self) -> list[Receipt]:
        """Return the receipts that the job and its readers still need."""
        return self.store.known_receipts()

    def process(self, rows: DataFrame, batch_id: int) -> None:
        batch = BatchTransaction(self.store, batch_id)
        if self.store.is_committed(batch.increment):
            # Already committed, but stateful operators must still process the rows to save state.
            rows.write.format("noop").mode("append").save()
            return
        self.apply(rows, batch)
        batch.commit()
        compacted_parts = batch.merge_small_parts(self.parts_per_merge)
        if compacted_parts or (batch_id + 1) % self.parts_per_merge == 0:
            self.store.summarise(self.summary() + compacted_parts)
