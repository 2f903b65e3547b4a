"""Base class for streaming jobs with exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbstone.sources.run_store import Run, RunStore


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as one run in `store`.

    All tables written by a batch commit atomically. After a failure, Spark replays the last batch,
    which is skipped if its run was already committed.
    """

    output_mode = "append"

    def __init__(self, store: RunStore):
        self.store = store

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, run: Run) -> None:
        """Write the changes from one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result of all committed batches."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` (``availableNow`` if unset)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.folder}/_progress")
            .trigger(**trigger)
        )
        return writer.foreachBatch(self.process).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new input since the last checkpoint and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping it if already committed."""
        label = f"batch-{batch_id}"
        if all(run.label != label for run in self.store.runs()):
            with self.store.run(label) as run:
                self.store_batch(batch_df, run)
        elif self.output_mode != "append":
            # A streaming aggregation only commits its state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
