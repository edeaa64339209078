"""Run streaming jobs that write to the warehouse with exactly-once semantics."""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.partitions import Layout
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.warehouse import TableVersion, Warehouse

FILE_SOURCE_OPTIONS = {
    # By default, a file source skips files more than a week older than its newest file.
    "maxFileAge": "36500d",
    # Cap the micro-batch size to limit reprocessing after a failure while catching up on a backlog.
    "maxBytesPerTrigger": str(256 * 2**30),
}


class StreamJob(ABC):
    """Base class for streaming jobs that write new warehouse table versions for each micro-batch.

    All job state is stored in those tables, which are published atomically with the batch ID. A batch that Spark
    retries after a failure is therefore either skipped or applied to the same state as the first attempt. No
    watermark is used because late-arriving rows must always be included.
    """

    name: str

    def __init__(
        self,
        warehouse: Warehouse,
        layout: Layout | None = None,
        policy: Policy = DEFAULT_POLICY,
    ):
        self.warehouse = warehouse
        self.layout = layout or Layout()
        self.policy = policy

    @abstractmethod
    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        """Write new table versions that include ``batch_df``, without publishing them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage and publish a micro-batch, skipping it if it has already been committed."""
        release = self.warehouse.release()
        if release.has_reached(self.name, batch_id):
            return
        with scratch_scope(self.warehouse.spark):
            staged_tables = [
                replace(table, notes={**table.notes, "stream": self.name})
                for table in self.stage(batch_df)
            ]
        for table in staged_tables:
            # The stream only tracks its own progress, so it would double-count rows already loaded by another job.
            if release.tables.get(table.name, table).notes.get("stream") != self.name:
                raise ValueError(
                    f"{table.name} was written by another job; give {self.name} a warehouse without it"
                )
        self.warehouse.publish(*staged_tables, progress={self.name: batch_id})

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        Run at ``trigger_interval`` (e.g. ``"1 minute"``) if given; otherwise, process all available data and stop.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_path = self.warehouse.folder.path(f"_checkpoints/{self.name}")
        return (
            stream_df.writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_path)
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()
