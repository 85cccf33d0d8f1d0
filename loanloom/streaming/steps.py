"""Entry points that run each step of the archiving stream separately on a data folder's ``loan_drops`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import DEFAULT_STATE
from loanloom.operators.ingest import Reading, loan_records
from loanloom.sources import tables
from loanloom.sources.archive import Archive
from loanloom.sources.scratch import create_scratch_folder
from loanloom.sources.text import as_text_files
from loanloom.streaming import sources
from loanloom.streaming.archiving import ArchiveRecords
from loanloom.streaming.ledger import Tally, totals_aggregates, with_running_totals
from loanloom.streaming.totals import IntervalTotals


def _drain_stream(stream: DataFrame) -> DataFrame:
    """Run a stateless stream over all currently available files and return its output."""
    spark = stream.sparkSession
    output_dir = create_scratch_folder(spark, "drained")
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    ).trigger(availableNow=True)
    writer.start(output_dir, "parquet").awaitTermination()
    return spark.read.schema(stream.schema).parquet(output_dir)


def stream_text_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``loan_drops`` as text files and return every line streamed from them."""
    return _drain_stream(
        sources.stream_text_source(
            spark, as_text_files(tables.loan_drops(spark, data_dir))
        ).select("line")
    )


def stream_loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan records parsed from the ``loan_drops`` stream."""
    return _drain_stream(
        loan_records(sources.stream_drops(spark, data_dir), Reading.LEGACY)
    )


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the archive after streaming all of ``loan_drops`` into it."""
    archive = Archive.copy_of(tables.loan_archive(spark, data_dir))
    ArchiveRecords(archive, create_scratch_folder(spark, "archiving")).catch_up(
        sources.stream_drops(spark, data_dir)
    )
    return archive.read()


def _interval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    job = IntervalTotals(spark, create_scratch_folder(spark, "intervals"))
    return job.catch_up(sources.stream_drops(spark, data_dir)).result()


def _running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals per batch, initialized from one two-column scan of the archive, without copying it."""
    initial_totals = Tally(
        *tables.loan_archive(spark, data_dir)
        .agg(*totals_aggregates(DEFAULT_STATE))
        .first()
    )
    return with_running_totals(
        _interval_totals(spark, data_dir), initial_totals, "batch_start"
    )


def stream_batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count across all states for each non-empty 10-second batch."""
    return _interval_totals(spark, data_dir).selectExpr(
        "batch_start", "records AS record_count"
    )


def stream_batch_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funded total of the default state (case-insensitive) for each non-empty 10-second batch."""
    return _interval_totals(spark, data_dir).selectExpr(
        "batch_start", "if(amounts > 0, total, NULL) AS total"
    )


def stream_cumulative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's cumulative record count after each non-empty 10-second batch."""
    return _running_totals(spark, data_dir).selectExpr(
        "batch_start", "cumulative_count AS record_count"
    )


def stream_cumulative_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default state's funded total across the archive after each non-empty 10-second batch."""
    return _running_totals(spark, data_dir).selectExpr(
        "batch_start", "cumulative_total AS total"
    )
