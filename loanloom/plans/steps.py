"""Run individual batch job steps against the tables in a data directory.

Use these to debug an incorrect total by inspecting the output of a single reader, ingest step, filter or writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import (
    DECLARED_ORDER,
    DEFAULT_STATE,
    NAME_ORDER,
    ORIGIN_COLUMNS,
    standard_layout,
)
from loanloom.operators import columns, ingest, selection, totals
from loanloom.operators.ingest import Reading
from loanloom.sources import extracts, tables, text
from loanloom.sources.scratch import create_scratch_folder

# The nine column names expected by consumers of older extracts.
CAMEL_CASE_NAMES = "loanAmt, fundedAmt, term, intRate, grade, homeOwnership, annualIncome, addressState, policyCode"


def _loans(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = NAME_ORDER
) -> DataFrame:
    """Parse the exports in legacy mode. Only the requested fields are repaired and cleaned."""
    lines = tables.loan_feed(spark, data_dir)
    return ingest.records(lines, standard_layout(fields), Reading.LEGACY).selectExpr(
        *fields
    )


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = ingest.drop_noise_lines(tables.loan_feed(spark, data_dir))
    return ingest.extract_fields(lines, reading=Reading.LEGACY).selectExpr(
        *ORIGIN_COLUMNS, *DECLARED_ORDER
    )


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports as untyped CSV, taking the column count from the field dictionary."""
    column_count = max(
        (field.field_pos + 1 for field in tables.field_dictionary(spark, data_dir)),
        default=None,
    )
    return text.csv_scan_raw(
        spark, text.as_text_files(tables.loan_feed(spark, data_dir)), column_count
    )


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports as text files, one row per physical line."""
    return text.text_scan(
        spark, text.as_text_files(tables.loan_feed(spark, data_dir))
    ).select("line")


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive with its stored schema."""
    return tables.loan_archive(spark, data_dir)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default state's records to a headerless CSV extract and read them back."""
    path = create_scratch_folder(spark, "extract")
    extracts.csv_sink(selection.filter_state(_loans(spark, data_dir)), path)
    return extracts.csv_extract_scan(spark, path)


def parquet_sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default state's archived loans, overwrite them with its export records and read back the result."""
    path = create_scratch_folder(spark, "extract")
    for loans in (tables.loan_archive(spark, data_dir), _loans(spark, data_dir)):
        extracts.parquet_sink_overwrite(
            selection.filter_state(loans).selectExpr(*DECLARED_ORDER), path
        )
    return extracts.parquet_scan(spark, path)


def parquet_sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive and then the export records to one directory and read back the result."""
    path = create_scratch_folder(spark, "appended")
    for loans in (tables.loan_archive(spark, data_dir), _loans(spark, data_dir)):
        extracts.parquet_sink_append(loans.selectExpr(*NAME_ORDER), path)
    return extracts.parquet_scan(spark, path)


def drop_noise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines, excluding empty lines, headers and footers."""
    return ingest.drop_noise_lines(tables.loan_feed(spark, data_dir)).selectExpr(
        *ORIGIN_COLUMNS, "line"
    )


def repair_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop noise lines from the exports and apply the legacy comma repair."""
    return ingest.repair_commas(drop_noise_lines(spark, data_dir))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine raw legacy fields from each non-noise export line. All are null if the line is too short."""
    return _fields(spark, data_dir)


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes, percent signs and padding from the nine legacy fields of each non-noise export line."""
    return ingest.clean_fields(_fields(spark, data_dir), DECLARED_ORDER)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived loans with a non-null funded amount."""
    return ingest.drop_incomplete(tables.loan_archive(spark, data_dir))


def loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest on the union of the exports and the file drops."""
    lines = (
        tables.loan_feed(spark, data_dir)
        .select("line")
        .union(tables.loan_drops(spark, data_dir).select("line"))
    )
    return ingest.loan_records(lines, Reading.LEGACY)


def apply_schema(
    spark: SparkSession, data_dir: str, names: str = CAMEL_CASE_NAMES
) -> DataFrame:
    """Return the export records with their columns in declared order and renamed to ``names``."""
    return columns.apply_schema(
        _loans(spark, data_dir).selectExpr(*DECLARED_ORDER), names
    )


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``archived_loans`` SQL view for the default state's archived loans."""
    return selection.state_loans_by_sql(
        tables.loan_archive(spark, data_dir), "archived_loans", DEFAULT_STATE
    )


def filter_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export records that match the default state exactly."""
    return selection.filter_state(_loans(spark, data_dir))


def filter_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export records that match the default state, ignoring case."""
    return selection.filter_ignore_case(
        _loans(spark, data_dir), "address_state", DEFAULT_STATE
    )


def project_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export record's funded amount as a decimal, or null if it is not numeric."""
    return totals.project_amounts(_loans(spark, data_dir, ["funded_amt"]))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the exports."""
    return totals.record_count(_loans(spark, data_dir, []))


def funded_total_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the funded amounts in the exports for the default state."""
    return totals.funded_total_state(
        _loans(spark, data_dir, ["address_state", "funded_amt"])
    )


def funded_total_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the funded amounts in the exports for policy code 1."""
    return totals.funded_total_policy(
        _loans(spark, data_dir, ["policy_code", "funded_amt"])
    )


def funded_total_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default state's Parquet extract and compute the funded total from it."""
    path = create_scratch_folder(spark, "extract")
    extracts.parquet_sink_overwrite(
        selection.filter_state(_loans(spark, data_dir)).selectExpr(*DECLARED_ORDER),
        path,
    )
    return totals.funded_total(extracts.parquet_scan(spark, path))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 archived loans, sorted with nulls first to surface malformed rows."""
    return selection.preview(tables.loan_archive(spark, data_dir), order_by=NAME_ORDER)


def has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the file drops contain any records."""
    return selection.has_rows(
        ingest.loan_records(tables.loan_drops(spark, data_dir), Reading.LEGACY)
    )
