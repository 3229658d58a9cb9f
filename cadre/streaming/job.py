"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cadre.session import settings


class StreamingJob(ABC):
    """A job that updates a result stored under ``folder`` on each micro-batch."""

    output_mode: ClassVar[str] = "append"
    stream_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, folder: str) -> None:
        self.folder = folder.rstrip("/")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, including stateful ones, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Write one micro-batch of the prepared stream. The batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch, _batch_id: self.apply(batch))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # The query clones the session on start, so it keeps these settings after the block exits.
        with settings(stream.sparkSession, self.stream_settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
