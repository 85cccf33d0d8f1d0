"""Filter loans by state, policy code or SQL query, and preview the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.text import equals_ignoring_case, quoted
from loanloom.layout import DEFAULT_STATE, POLICY_CODES

PREVIEW_ROWS = 20


def filter_state(loans: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Filter loans by exact state match. The predicate is pushed down to Parquet scans."""
    return loans.where(F.col("address_state") == state)


def filter_ignore_case(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows where the column equals the value, ignoring case. Null never matches."""
    return df.where(equals_ignoring_case(column, value))


def filter_known_states(loans: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Replace ``address_state`` with an uppercase ``state_code`` and keep the loans that match ``state_codes``."""
    normalized_df = loans.withColumn("state_code", F.upper("address_state")).drop(
        "address_state"
    )
    return normalized_df.join(state_codes, "state_code", "left_semi")


def has_invalid_policy(allowed_codes: Sequence[str] = POLICY_CODES) -> Column:
    """Return whether the policy code is null or not in ``allowed_codes``, compared as strings."""
    code = F.col("policy_code")
    return code.isNull() | ~code.isin(*allowed_codes)


def invalid_policy_records(
    loans: DataFrame, allowed_codes: Sequence[str] = POLICY_CODES
) -> DataFrame:
    """Return the loans that fail the policy-code audit. This usually catches lines with shifted fields."""
    return loans.where(has_invalid_policy(allowed_codes))


def sql_view(
    loans: DataFrame,
    view_name: str,
    statement: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create or replace a temp view of the loans and run a parameterized SQL statement."""
    loans.createOrReplaceTempView(view_name)
    return loans.sparkSession.sql(statement, args=dict(args or {}))


def state_loans_by_sql(
    loans: DataFrame, view_name: str, state: str, column: str = "address_state"
) -> DataFrame:
    """Register the loans as a temp view and query it for an exact state match."""
    return sql_view(
        loans,
        view_name,
        f"SELECT * FROM {quoted(view_name)} WHERE {quoted(column)} = :state",
        {"state": state},
    )


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows. With ``order_by``, each task keeps only its top rows, avoiding a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def has_rows(df: DataFrame) -> DataFrame:
    """Return a single row indicating whether the input is non-empty, stopping at the first row found."""
    return df.limit(1).selectExpr("count(*) > 0 AS has_rows")


def display(df: DataFrame, title: str) -> None:
    """Print a title, the schema and the first rows."""
    print(title)
    df.printSchema()
    df.show(PREVIEW_ROWS)
