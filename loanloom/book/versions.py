"""Loan record versions and their order of precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import ARRIVAL_ORDER
from loanloom.operators.ingest import typed_records
from loanloom.operators.merging import max_by_key
from loanloom.sources import tables

# Versions sort by event date, then by arrival, and the latest takes precedence. Exports have a null arrival
# time, which sorts first, so any drop for the same date supersedes them.
VERSION_ORDER = ("as_of_date", *ARRIVAL_ORDER)
VERSION_SCHEMA = "loan_id string, as_of_date date, arrived_at timestamp, file_name string, line_no bigint"

# Deduplicates by loan ID, keeping the latest version.
keep_latest_versions = max_by_key(["loan_id"], VERSION_ORDER)


def with_arrival_metadata(lines: DataFrame) -> DataFrame:
    """Normalize export or drop lines to ``arrived_at`` (null for exports), ``file_name``, ``line_no`` and ``line``."""
    arrival_sql = (
        "arrived_at"
        if "arrived_at" in lines.columns
        else "timestamp(NULL) AS arrived_at"
    )
    return lines.selectExpr(arrival_sql, "file_name", "line_no", "line")


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of export and drop lines."""
    return with_arrival_metadata(tables.loan_feed(spark, data_dir)).union(
        with_arrival_metadata(tables.loan_drops(spark, data_dir))
    )


def parse_versions(lines: DataFrame, *fields: str) -> DataFrame:
    """Return ``loan_id``, the version columns and the typed fields for records with a loan ID and a valid date."""
    records = typed_records(
        with_arrival_metadata(lines), "loan_id", "as_of_date", *fields
    )
    return records.where("loan_id != '' AND as_of_date IS NOT NULL").selectExpr(
        "loan_id", *VERSION_ORDER, *fields
    )


def parse_status_reports(lines: DataFrame) -> DataFrame:
    """Return the versions with a non-empty ``loan_status``."""
    return parse_versions(lines, "loan_status").where("loan_status != ''")


def version_sql(*fields: str) -> str:
    """Return SQL for a struct that sorts in version order and includes the given fields."""
    return f"struct({', '.join([*VERSION_ORDER, *fields])})"
