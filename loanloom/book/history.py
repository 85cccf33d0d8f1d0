"""Loan status history and point-in-time snapshots, based on event time rather than arrival time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.book.versions import (
    read_all_lines,
    parse_status_reports,
    version_sql,
    parse_versions,
)
from loanloom.sources.extracts import replace_table
from loanloom.sources.scratch import create_scratch_folder

MONTH_ENDS = (
    date(2023, 12, 31),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 3, 31),
)


def build_status_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per loan and status period, covering ``[valid_from, valid_to)``.

    Reports are first deduplicated to one per loan and day, so each window partition is bounded by the
    number of days, regardless of how often the loan is reported.
    """
    window_sql = "OVER (PARTITION BY loan_id ORDER BY as_of_date)"
    daily_statuses = (
        parse_status_reports(lines)
        .groupBy("loan_id", "as_of_date")
        .agg(F.expr(f"max({version_sql('loan_status')}).loan_status AS loan_status"))
    )
    numbered = daily_statuses.selectExpr(
        "*",
        f"lag(loan_status) {window_sql} AS previous_status",
        f"row_number() {window_sql} AS report_no",
        "count(*) OVER (PARTITION BY loan_id) AS reports",
    )
    return numbered.where("loan_status IS DISTINCT FROM previous_status").selectExpr(
        "loan_id",
        "as_of_date AS valid_from",
        f"lead(as_of_date) {window_sql} AS valid_to",
        "loan_status",
        f"coalesce(lead(report_no) {window_sql}, reports + 1) - report_no AS report_count",
    )


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the loan status history table, built from the exports and all drops."""
    return replace_table(
        build_status_history(read_all_lines(spark, data_dir)),
        create_scratch_folder(spark, "history"),
    )


def roll_rates(lines: DataFrame) -> DataFrame:
    """Compute status transition counts and rates from each loan's latest export to its latest subsequent drop.

    Loans missing from the exports start as ``New``, and loans without a later drop end as ``No News``.
    """
    version_struct = version_sql("loan_status")
    latest_reports = (
        parse_status_reports(lines)
        .groupBy("loan_id")
        .agg(
            F.expr(
                f"max({version_struct}) FILTER (WHERE arrived_at IS NULL) AS exported"
            ),
            F.expr(
                f"max({version_struct}) FILTER (WHERE arrived_at IS NOT NULL) AS dropped"
            ),
        )
    )
    has_update = "exported IS NULL OR dropped.as_of_date > exported.as_of_date"
    transitions = latest_reports.groupBy(
        F.expr("coalesce(exported.loan_status, 'New') AS from_status"),
        F.expr(f"if({has_update}, dropped.loan_status, 'No News') AS to_status"),
    ).agg(F.expr("count(*) AS loan_count"))
    return transitions.selectExpr(
        "*", "loan_count / sum(loan_count) OVER (PARTITION BY from_status) AS roll_rate"
    )


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status roll rates from the exports to the drops."""
    return roll_rates(read_all_lines(spark, data_dir))


def get_snapshots_as_of(
    lines: DataFrame, days: Sequence[date], *fields: str
) -> DataFrame:
    """Return each loan's latest version as of each day, with the given fields.

    The ``standings`` array is in date order and holds null for days before the loan's first version.
    A single aggregation finds the latest version in each period between consecutive dates. Empty periods
    are forward-filled, which avoids a join or duplicating records per day.
    """
    period_ends = [f"DATE '{day}'" for day in sorted(set(days))]
    period_sql = (
        "CASE "
        + " ".join(
            f"WHEN as_of_date <= {end} THEN {index}"
            for index, end in enumerate(period_ends)
        )
        + " END"
    )
    version_struct = version_sql(*fields)
    latest_cols = [f"winner_{index}" for index in range(len(period_ends))]
    aggregates = (
        F.expr(f"max({version_struct}) FILTER (WHERE period = {n}) AS {name}")
        for n, name in enumerate(latest_cols)
    )
    loans = (
        parse_versions(lines, *fields)
        .withColumn("period", F.expr(period_sql))
        .groupBy("loan_id")
        .agg(*aggregates)
    )
    snapshots = F.array(
        *(F.coalesce(*latest_cols[index::-1]) for index in range(len(period_ends)))
    )
    return loans.select("loan_id", snapshots.alias("standings"))


def get_balances_as_of(
    lines: DataFrame, days: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Aggregate loan counts and open principal by status, using each loan's latest version as of each day."""
    stack_args = [
        f"DATE '{day}', standings[{index}]"
        for index, day in enumerate(sorted(set(days)))
    ]
    return (
        get_snapshots_as_of(lines, days, "loan_status", "open_principal")
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (month_end, standing)"
        )
        .where("standing IS NOT NULL")
        .groupBy("month_end", "standing.loan_status")
        .agg(
            F.expr("count(*) AS loan_count"),
            F.expr("sum(standing.open_principal) AS open_total"),
        )
    )


def month_end_balances(
    spark: SparkSession, data_dir: str, month_ends: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return open principal by status at each month end, restated to include late-arriving records."""
    return get_balances_as_of(read_all_lines(spark, data_dir), month_ends)
