"""Helpers for streaming from a landing directory and running checkpointed streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gaugelake.session import session_settings
from gaugelake.sources.table import BatchId

# These jobs must not drop late rows, so state is never evicted. RocksDB keeps it off the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read Parquet files recursively under ``path`` as a stream.

    Use a landing directory, not a maintained table: compacted files would be treated as new input.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sinks configured. Restarting from the same checkpoint resumes where it stopped."""

    spark: SparkSession
    writer: DataStreamWriter

    @classmethod
    def for_each_batch(
        cls,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, BatchId], object],
        output_mode: str = "append",
    ) -> "StreamJob":
        """Create a job that calls ``process_batch`` with each micro-batch and a ``BatchId`` for replay detection."""

        def process_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
            # The query ID is tied to the checkpoint, so batch 0 of a new checkpoint is not mistaken for a replay.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(batch_df, BatchId(f"stream:{query_id}", batch_number))

        return cls(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                process_with_batch_id
            ),
        )

    def start(
        self, checkpoint_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted.

        The number of state partitions is fixed on the first start, from ``spark.sql.shuffle.partitions``.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, _STATE_STORE_CONFIG):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_path
            )

    def drain(self, checkpoint_path: str) -> StreamingQuery:
        """Process all available input and return the terminated query with its progress reports."""
        query = self.start(checkpoint_path)
        query.awaitTermination()
        return query
