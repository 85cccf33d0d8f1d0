"""Base class for streaming jobs, providing a folder for checkpoints and outputs, and idempotent batch writes."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.sources.filesystem import FileSystem
from loanloom.streaming.sources import stream_text_source

TRIGGER_SECONDS = 10


def batch_number(name: str) -> int:
    """Extract the zero-based batch ID from a batch name."""
    return int(name.rpartition("-")[2])


class StreamJob(ABC):
    """A job over a stream of lines. Restarting it with the same folder resumes from its checkpoint.

    Spark replays a batch if the query stopped before committing it. Every batch therefore has a name that is
    unique across all streams, which jobs use as the segment name when writing to segmented tables.
    """

    output_mode = "append"
    # Whether a watched file's arrival time is its processing time rather than its modification time.
    arrives_on_pickup = False
    # Whether a batch reads all available files in the watched folder instead of being rate limited.
    takes_all_files = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.checkpoint = f"{self.folder}/_checkpoint"

    def transform(self, lines: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return lines

    @abstractmethod
    def write_batch(self, batch: DataFrame, name: str) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        lines: DataFrame,
        every_seconds: float | None = TRIGGER_SECONDS,
        since: datetime | None = None,
    ) -> StreamingQuery:
        """Start the query with the given trigger interval or, if None, process all available lines and stop.

        If ``since`` is set (UTC if naive), lines that arrived before it are skipped. The first start persists
        this cutoff, so a restart cannot skip data that arrived while the job was down.
        """
        return self._run(self._without_backlog(lines, since), every_seconds)

    def _without_backlog(self, lines: DataFrame, since: datetime | None) -> DataFrame:
        start_time = self.remember(
            "since", since and since.replace(tzinfo=since.tzinfo or UTC).isoformat()
        )
        return (
            lines.where(F.col("arrived_at") >= datetime.fromisoformat(start_time))
            if start_time
            else lines
        )

    def _run(self, lines: DataFrame, every_seconds: float | None) -> StreamingQuery:
        stream_id = self.remember("stream_id", uuid.uuid4().hex)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch, f"{stream_id}-{batch_id:010d}")

        trigger = (
            {"availableNow": True}
            if every_seconds is None
            else {"processingTime": f"{every_seconds} seconds"}
        )
        writer = (
            self.transform(lines)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .foreachBatch(process_batch)
            .start()
        )

    def watch(
        self,
        folder: str,
        every_seconds: float | None = TRIGGER_SECONDS,
        since: datetime | None = None,
    ) -> StreamingQuery:
        """Start the job on the text files that arrive in a folder. ``since`` filters on file modification time."""
        lines = self._without_backlog(
            stream_text_source(self.spark, folder, all_at_once=self.takes_all_files),
            since,
        )
        if self.arrives_on_pickup:
            # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
            lines = lines.withColumn("arrived_at", F.current_timestamp())
        return self._run(lines, every_seconds)

    def catch_up(self, lines: DataFrame, since: datetime | None = None) -> Self:
        """Process all available lines, wait for completion, and return the job."""
        self.start(lines, None, since).awaitTermination()
        return self

    @staticmethod
    def advance_state(batch: DataFrame) -> None:
        """Consume a replayed batch whose output already exists, as Spark only updates state when rows are read."""
        batch.write.format("noop").mode("append").save()

    def remember(self, key: str, value: Any) -> Any:
        """Persist a value in the checkpoint folder unless the key is already set, and return the stored value."""
        fs = FileSystem(self.spark, self.checkpoint)
        path = f"{self.checkpoint}/{key}.json"
        if not fs.exists(path):
            fs.write_json(path, value)
        return fs.read_json(path)

    def recall(self, key: str) -> Any:
        """Return the value stored for a key, or None if it is not set."""
        fs = FileSystem(self.spark, self.checkpoint)
        path = f"{self.checkpoint}/{key}.json"
        return fs.read_json(path) if fs.exists(path) else None
