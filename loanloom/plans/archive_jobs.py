"""Batch jobs on the archive: extracts, type casting, backfills and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.text import equals_ignoring_case
from loanloom.functions.values import utc_day
from loanloom.layout import (
    DECLARED_ORDER,
    DEFAULT_POLICY_CODE,
    DEFAULT_STATE,
    NAME_ORDER,
)
from loanloom.operators import ingest
from loanloom.operators.columns import cast_columns
from loanloom.operators.ingest import Reading
from loanloom.operators.selection import filter_ignore_case
from loanloom.operators.skew import aggregate_many_groups
from loanloom.operators.totals import project_amounts
from loanloom.sources import tables
from loanloom.sources.archive import Archive
from loanloom.sources.extracts import csv_extract_scan, csv_sink, replace_table
from loanloom.sources.scratch import eager_checkpoint, create_scratch_folder


def extract_state(
    loans: DataFrame, output_path: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Overwrite a CSV extract with one state's loans, matched case-insensitively, and read it back."""
    csv_sink(
        filter_ignore_case(loans, "address_state", state).selectExpr(*NAME_ORDER),
        output_path,
    )
    return csv_extract_scan(loans.sparkSession, output_path)


def archive_state_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default state's archived loans after a CSV round trip, which turns empty strings into nulls."""
    return extract_state(
        tables.loan_archive(spark, data_dir), create_scratch_folder(spark, "extract")
    )


def write_typed_table(loans: DataFrame, output_path: str) -> DataFrame:
    """Overwrite a table with the loans that have a funded amount, casting amounts, rate and term to numeric types."""
    complete_df = ingest.drop_incomplete(loans).selectExpr(*DECLARED_ORDER)
    return replace_table(
        cast_columns(complete_df).withColumnRenamed("term", "term_months"), output_path
    )


def typed_loan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive to a typed table. Values that are invalid for their column become null."""
    return write_typed_table(
        tables.loan_archive(spark, data_dir), create_scratch_folder(spark, "typed")
    )


def backfill(
    archive: Archive,
    lines: DataFrame,
    name: str,
    reading: Reading = Reading.LEGACY,
    state: str = DEFAULT_STATE,
    policy_code: str = DEFAULT_POLICY_CODE,
) -> DataFrame:
    """Append an export's records to the archive and return ``before``, ``appended`` and ``after`` metrics.

    ``name`` is the idempotency key: a backfill that is already in the archive is not appended again.
    """

    def compute_metrics(stage: str, df: DataFrame) -> DataFrame:
        amounts = project_amounts(df, "funded_amt", "address_state", "policy_code")
        amount = F.col("amount")
        return amounts.select(
            F.lit(stage).alias("stage"),
            F.count("*").alias("record_count"),
            F.sum(F.when(equals_ignoring_case("address_state", state), amount)).alias(
                "state_total"
            ),
            F.sum(F.when(F.col("policy_code") == policy_code, amount)).alias(
                "policy_total"
            ),
        )

    # Checkpoint now: within one query, Spark treats two scans of a path as identical even if files were added in between.
    before_metrics = eager_checkpoint(compute_metrics("before", archive.read()))
    loans = ingest.loan_records(lines, reading)
    should_append = not archive.has(name) and not loans.isEmpty()
    if should_append:
        archive.add(name, loans)
    appended_metrics = compute_metrics(
        "appended", archive.scan(archive.data_files(name) if should_append else [])
    )
    return before_metrics.union(appended_metrics).union(
        compute_metrics("after", archive.read())
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all exports into a copy of the archive and report the effect on its record count and totals."""
    archive = Archive.copy_of(tables.loan_archive(spark, data_dir))
    return backfill(archive, tables.loan_feed(spark, data_dir), "exports")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily file drops to a copy of the archive, compact it and return distinct rows with their counts."""
    archive = Archive.copy_of(tables.loan_archive(spark, data_dir))
    incoming_df = ingest.records(
        tables.loan_drops(spark, data_dir), reading=Reading.LEGACY
    )
    daily_df = incoming_df.select(*NAME_ORDER, utc_day("arrived_at").alias("day")).hint(
        "rebalance", "day"
    )
    archive.add("drops", daily_df, files_by="day")
    archive.compact()
    return aggregate_many_groups(
        archive.read(), NAME_ORDER, F.expr("count(*) AS copies")
    )
