"""Source setup, checkpointing and micro-batch handling shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayfold.sources.events import flatten, stream_log
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import publish_mart
from wayfold.sources.workspace import materialize, scratch_space, new_work_folder


class StreamJob(ABC):
    """Base class for jobs that stream the event log into tables under `output`, which also holds the checkpoint."""

    def __init__(self, raw: RawLayer, output: str) -> None:
        self.raw = raw
        self.spark = raw.spark
        self.output = output

    @abstractmethod
    def select(self, events: DataFrame) -> DataFrame:
        """Filter and project the flattened event stream, and deduplicate or aggregate it in Spark's state store."""

    @abstractmethod
    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent, as a restart may replay the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
        publish_to: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval`, it stops after processing all available data.

        If `publish_to` is set, the result is published under that directory as plain Parquet after every micro-batch.
        """
        self.raw.check_log()
        events = flatten(
            stream_log(self.spark, self.raw.path_of("events"), files_per_batch)
        )
        return (
            self.select(events)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self._take(batch_df, batch_id, publish_to)
            )
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available data and return the result."""
        self.start(files_per_batch).awaitTermination()
        return self.result()

    @classmethod
    def run_once(cls, spark: SparkSession, input_dir: str) -> DataFrame:
        """Stream the full log from `input_dir` into a new work directory and return the result."""
        return cls(
            RawLayer.in_folder(spark, input_dir), new_work_folder(spark, cls.__name__)
        ).catch_up()

    def _take(self, batch_df: DataFrame, batch_id: int, publish_to: str | None) -> None:
        # Materialize the batch so its stateful operator runs exactly once. Read it back in the job's own session,
        # because adaptive query execution is disabled in a stateful stream's session.
        with scratch_space(self.spark):
            self.apply(batch_id, materialize(batch_df, reader=self.spark))
            if publish_to:
                publish_mart(self.result(), publish_to, type(self).__name__)
