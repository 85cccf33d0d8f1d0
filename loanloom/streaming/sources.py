"""Streaming sources of raw input lines, with the columns ``file_name``, ``arrived_at`` and ``line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loanloom.sources.tables import DROPS_SCHEMA, table_path
from loanloom.sources.text import as_lines, number_lines, with_split_positions

# Micro-batch size limit per core. Splitting a backlog into batches limits the work repeated after a failure.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for new files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def _rate_limited_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return file_stream(spark).option("maxFilesPerTrigger", files_per_batch)
    return file_stream(spark).option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_text_source(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    *,
    all_at_once: bool = False,
) -> DataFrame:
    """Stream text files from a folder, oldest first. Files must be moved in atomically, not written in place."""
    reader = (
        file_stream(spark)
        if all_at_once
        else _rate_limited_reader(spark, files_per_batch)
    )
    return as_lines(reader.text(folder, recursiveFileLookup=True))


def stream_table_source(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table of raw lines that already have a ``line_no``. Order is not guaranteed."""
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = _rate_limited_reader(spark, files_per_batch).schema(DROPS_SCHEMA)
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)


def stream_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``loan_drops`` table in ``data_dir``."""
    return stream_table_source(spark, table_path(data_dir, "loan_drops"))


def numbered(batch: DataFrame) -> DataFrame:
    """Add ``line_no`` to a micro-batch if it is missing. Lines from text files can only be numbered per batch."""
    return (
        batch
        if "line_no" in batch.columns
        else number_lines(with_split_positions(batch))
    )
