"""Base class for streaming jobs, with an output table, a checkpoint and two trigger modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlake.settings import limit_task_size
from flightlake.sources.versioned import VersionedTable


class StreamJob(ABC):
    """A streaming job that maintains the table at `path` with exactly-once semantics.

    The checkpoint is stored in the table directory because neither is usable without the other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    def start(self, source_df: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch every `interval`."""
        return self._start(source_df, processingTime=interval)

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(source_df, availableNow=True).awaitTermination()

    def _start(
        self, source_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        writer = self.writer(source_df).option(
            "checkpointLocation", f"{self.path}/_checkpoint"
        )
        # A query captures the session config at startup and uses it to split each batch's files.
        with limit_task_size(source_df.sparkSession):
            return writer.trigger(**trigger_options).start()


def is_batch_committed(table: VersionedTable, batch: int) -> bool:
    """Return whether `batch` is already committed, meaning it is being replayed after a restart."""
    if table.has_reached(batch + 1):
        # If the checkpoint is lost, batch IDs restart at 0 and new batches would look like replays.
        raise RuntimeError(
            f"the table at {table.path} is ahead of its stream's checkpoint"
        )
    return table.has_reached(batch)
