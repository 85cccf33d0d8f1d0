"""The landing table: raw input lines with their file name, line number and arrival time, appended in arrival order.

Order-sensitive jobs stream from this table instead of reading the watched folder directly. Stored lines
can also be replayed through a landing table to reprocess them in their original stream order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.increments import with_batch_numbers
from loanloom.sources import tables
from loanloom.sources.extracts import COMPRESSION
from loanloom.sources.filesystem import FileSystem
from loanloom.sources.scratch import passing_folder
from loanloom.streaming.job import StreamJob
from loanloom.streaming.sources import file_stream, numbered

# Default size of a replay batch, in bytes of text per core.
REPLAY_BYTES_PER_CORE = 32 * 1024 * 1024


class LandingTable:
    """A Parquet table in which each batch is published atomically as a subfolder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)
        self.files.make_folder(path)

    def deliver(self, batch_name: str, lines: DataFrame) -> None:
        """Append lines as a named batch. Idempotent: does nothing if the batch already exists."""
        if not self.files.exists(f"{self.path}/{batch_name}"):
            staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            lines.selectExpr(
                "file_name", "line_no", "arrived_at", "line"
            ).write.parquet(staging_path, compression=COMPRESSION)
            self.files.publish(staging_path, f"{self.path}/{batch_name}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(tables.DROPS_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. Micro-batches never split a published batch, so arrival order is preserved."""
        return (
            file_stream(self.spark)
            .schema(tables.DROPS_SCHEMA)
            .parquet(self.path, recursiveFileLookup=True)
        )


class LandFiles(StreamJob):
    """Numbers the lines of incoming text files and appends them to the landing table in ``folder``."""

    arrives_on_pickup = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = LandingTable(spark, folder)

    def write_batch(self, batch: DataFrame, name: str) -> None:
        self.table.deliver(name, numbered(batch))

    def result(self) -> DataFrame:
        return self.table.read()


def replay(
    job: StreamJob, lines: DataFrame, batch_bytes: int | None = None
) -> DataFrame:
    """Replay stored lines through a job in arrival order, using size-limited batches, and return its result.

    The lines are partitioned by batch in a single pass, then the partitions are moved into a landing table one by one.
    """
    batch_bytes = (
        batch_bytes or REPLAY_BYTES_PER_CORE * job.spark.sparkContext.defaultParallelism
    )
    with passing_folder(job.spark, "replay") as temp_dir:
        with_batch_numbers(lines, batch_bytes).write.parquet(
            f"{temp_dir}/pending", partitionBy="batch"
        )
        landing = LandingTable(job.spark, f"{temp_dir}/landing")
        for batch_id in sorted(
            int(name.partition("=")[2])
            for name in landing.files.names(f"{temp_dir}/pending/batch=*")
        ):
            landing.files.publish(
                f"{temp_dir}/pending/batch={batch_id}",
                f"{landing.path}/batch-{batch_id}",
            )
            job.catch_up(landing.stream())
    return job.result()
