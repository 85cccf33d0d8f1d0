"""Exact counts and funded totals.

Sums use partial aggregation, so only one row per task and group is shuffled. Non-numeric amounts are
excluded from totals and counted as unparsed; a total with no numeric amounts is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.text import quoted
from loanloom.functions.values import number
from loanloom.layout import DEFAULT_POLICY_CODE, DEFAULT_STATE
from loanloom.operators.selection import filter_ignore_case, filter_state


def project_amounts(
    loans: DataFrame, column: str = "funded_amt", *keep_columns: str
) -> DataFrame:
    """Select ``keep_columns``, followed by ``column`` as a decimal ``amount`` (null if non-numeric)."""
    return loans.select(*keep_columns, number(quoted(column)).alias("amount"))


def record_count(loans: DataFrame) -> DataFrame:
    """Return a single row with the record count."""
    return loans.selectExpr("count(*) AS record_count")


def aggregate_funding(
    loans: DataFrame, *group_by: str, column: str = "funded_amt"
) -> DataFrame:
    """Compute ``record_count``, ``total`` and ``unparsed_count`` per group, or over all loans if ungrouped."""
    return (
        project_amounts(loans, column, *group_by)
        .groupBy(*group_by)
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("sum(amount) AS total"),
            F.expr("count_if(amount IS NULL) AS unparsed_count"),
        )
    )


def funded_total(loans: DataFrame) -> DataFrame:
    """Return a single row with ``total``, ``total_text`` (plain notation, two decimals) and ``unparsed_count``."""
    return aggregate_funding(loans).selectExpr(
        "total", "string(total) AS total_text", "unparsed_count"
    )


def funded_total_state(loans: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Return the funded total for loans that exactly match the given state."""
    return funded_total(filter_state(loans, state))


def funded_total_policy(
    loans: DataFrame, policy_code: str = DEFAULT_POLICY_CODE
) -> DataFrame:
    """Return the funded total for one policy code across all states."""
    return funded_total(filter_ignore_case(loans, "policy_code", policy_code))
