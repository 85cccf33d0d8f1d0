"""Inspect a raw export before parsing it into records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import RECORD_WIDTH
from loanloom.operators.selection import display
from loanloom.sources import tables
from loanloom.sources.text import as_text_files, csv_scan_raw


def inspect_export(
    spark: SparkSession, input_path: str, width: int | None = None
) -> DataFrame:
    """Read CSV files as strings, print their schema and first rows, and return all rows."""
    raw_df = csv_scan_raw(spark, input_path, width)
    display(raw_df, "Export as plain CSV")
    return raw_df


def raw_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 52 fields of every non-blank export line, without trimming or casting."""
    return inspect_export(
        spark, as_text_files(tables.loan_feed(spark, data_dir)), RECORD_WIDTH
    )
