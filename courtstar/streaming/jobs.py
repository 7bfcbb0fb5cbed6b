"""Shared streaming components: a file source reader and a base class for checkpointed jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``base_dir``.

    Restarting with the same directory resumes from the checkpoint. An interrupted batch is
    replayed with the same batch number, which the tables use to apply it exactly once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's writer for ``stream_df`` without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``; if unset, load available data and stop."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()
