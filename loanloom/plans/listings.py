"""Queries that list the records and rejected lines in the exports. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import (
    DECLARED_ORDER,
    DEFAULT_STATE,
    NAME_ORDER,
    ORIGIN_COLUMNS,
    parse_layout,
)
from loanloom.operators import ingest
from loanloom.operators.ingest import Reading
from loanloom.operators.selection import invalid_policy_records, preview, sql_view
from loanloom.sources import tables
from loanloom.sources.extracts import replace_table
from loanloom.sources.scratch import create_scratch_folder

LOANS_VIEW = "loans"
STATE_STATEMENT = f"SELECT * FROM {LOANS_VIEW} WHERE address_state = :state"

STATUS_LIST_NAMES = (
    "loan_id, issue_month, loan_status, emp_title, funded_amt, application_type"
)
STATUS_LIST_POSITIONS = (0, 15, 16, 10, 3, 52)


def _legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.records(tables.loan_feed(spark, data_dir), reading=Reading.LEGACY)


def loan_records_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine fields of every record, parsed in legacy mode."""
    return ingest.loan_records(tables.loan_feed(spark, data_dir), Reading.LEGACY)


def loan_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine fields of every record, parsed in quote-aware CSV mode."""
    return ingest.loan_records(tables.loan_feed(spark, data_dir), Reading.CSV)


def quarantine_lines(
    lines: DataFrame, path: str, reading: Reading = Reading.LEGACY
) -> DataFrame:
    """Overwrite a quarantine table with the rejected lines and read it back."""
    return replace_table(ingest.rejected(ingest.parse_lines(lines, {}, reading)), path)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line rejected in legacy mode, with its file, line number and rejection reason."""
    return quarantine_lines(
        tables.loan_feed(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


def select_fields(
    lines: DataFrame,
    names: str,
    positions: Sequence[int],
    reading: Reading = Reading.CSV,
) -> DataFrame:
    """Select fields from every record, given comma-separated column names and one position per name."""
    layout = parse_layout(names, positions)
    # Apply the caller's names last so they cannot collide with input columns.
    temp_layout = {
        f"field_{index}": position for index, position in enumerate(layout.values())
    }
    return (
        ingest.records(lines, temp_layout, reading)
        .selectExpr(*temp_layout)
        .toDF(*layout)
    )


def runtime_layout_records(
    spark: SparkSession,
    data_dir: str,
    names: str = STATUS_LIST_NAMES,
    positions: Sequence[int] = STATUS_LIST_POSITIONS,
) -> DataFrame:
    """Parse the exports with a layout supplied at runtime. Defaults to a loan status listing."""
    return select_fields(tables.loan_feed(spark, data_dir), names, positions)


def audit_policy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose policy code is neither 1 nor 2 in legacy mode, with their file and line number."""
    return invalid_policy_records(_legacy_records(spark, data_dir)).selectExpr(
        *ORIGIN_COLUMNS, *DECLARED_ORDER
    )


def query_loans(
    lines: DataFrame,
    statement: str = STATE_STATEMENT,
    state: str = DEFAULT_STATE,
    reading: Reading = Reading.LEGACY,
) -> DataFrame:
    """Register the records as the ``loans`` temp view and run a SQL statement with ``:state`` as a bound parameter."""
    loans = ingest.loan_records(lines, reading).selectExpr(*DECLARED_ORDER)
    return sql_view(loans, LOANS_VIEW, statement, {"state": state})


def state_loans_sql(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Select all loans for one state from the exports using SQL."""
    return query_loans(tables.loan_feed(spark, data_dir), state=state)


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records of the exports, ordered by file name and line number."""
    return preview(
        _legacy_records(spark, data_dir).selectExpr(*ORIGIN_COLUMNS, *NAME_ORDER),
        order_by=ORIGIN_COLUMNS,
    )
