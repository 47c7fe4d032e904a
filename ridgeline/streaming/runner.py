"""Shared streaming job logic: query startup, exactly-once commits and backlog processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from ridgeline.sources.store import Batch, TableStore
from ridgeline.sources.tables import DocumentTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CLUSTER_PARTITIONS = 200


class StreamJob(ABC):
    """Base class for jobs that write each micro-batch to an output folder as a single commit."""

    output_mode = "append"
    batches_until_compaction = 200

    def __init__(self, spark: SparkSession, output_dir: str):
        self.store = TableStore(spark, output_dir)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of the prepared stream to `batch`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its latest commit."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggered at `interval` (e.g. "1 minute") or else by `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _stream_settings(self.store.spark):
            return (
                self.prepare(stream)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self.commit_epoch)
                .option("checkpointLocation", f"{self.store.folder}/_checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def commit_epoch(self, rows: DataFrame, epoch: int) -> None:
        """Commit a micro-batch, skipping a committed one that Spark replays after a restart."""
        if self.store.has_epoch(epoch + 1):
            raise RuntimeError(
                f"The checkpoint in {self.store.folder} is older than its tables"
            )
        if self.store.has_epoch(epoch):
            # Spark's state only advances if the rows are consumed.
            rows.write.format("noop").mode("append").save()
            return
        with self.store.batch(epoch) as batch:
            self.write(rows, batch)
        self.store.compact(from_batches=self.batches_until_compaction)


class FeedJob(StreamJob):
    """Base class for jobs that consume the update feed."""

    TABLE: str
    """The table that holds the job's result."""
    PARTS: tuple[str, ...] = ()
    """The document parts that the job reads. If empty, it reads the full document."""

    def read(self) -> DataFrame:
        return self.store.read(self.TABLE)

    def follow(self, table: DocumentTable) -> DataFrame:
        """Process all available data in a feed table and return the result."""
        return self.catch_up(table.stream(*self.PARTS))


def deduplicate_deliveries(stream: DataFrame) -> DataFrame:
    """Deduplicate by `delivery_id`, however late a duplicate arrives. Only IDs are kept in state.

    In a stream, `dropDuplicates` shuffles every duplicate of a row to the same task. Each task
    therefore deduplicates within its Arrow batches first, so that a sender stuck in a retry loop
    cannot stall the job through skew. Only the IDs leave the JVM for that step.
    """

    def mark_first_occurrences(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids, return_index=True)[1]] = True
        return pa.array(mask)

    is_first_in_batch = arrow_udf(
        mark_first_occurrences, "boolean"
    ).asNondeterministic()
    return stream.filter(is_first_in_batch("delivery_id")).dropDuplicates(
        ["delivery_id"]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch that is read twice, so that its stateful operators run only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any settings the session has not configured.

    State is stored off-heap in RocksDB. The number of state partitions is fixed for the lifetime of
    the stream. In local mode there is one per core. A cluster may still be scaling up when the
    stream starts, so it gets at least Spark's default number of partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": (
            cores if is_local else max(cores, _CLUSTER_PARTITIONS)
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
