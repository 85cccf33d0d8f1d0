"""Helpers for adding, renaming and casting DataFrame columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from loanloom.functions import values
from loanloom.functions.text import quoted
from loanloom.layout import parse_names

# Type conversions for the standard non-string fields.
_CONVERSIONS = {
    "loan_amt": values.number,
    "funded_amt": values.number,
    "term": values.term_months,
    "int_rate": values.number,
    "installment": values.number,
    "annual_income": values.number,
    "issue_month": values.month,
    "dti": values.number,
    "inquiries": values.number,
    "revolving_use": values.number,
    "open_principal": values.number,
    "total_paid": values.number,
    "principal_paid": values.number,
    "last_payment_month": values.month,
    "as_of_date": values.date,
}


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it. It cannot do
    that with generator output, so the values are routed through a single-row generator. Predicate pushdown
    still applies to all other columns.
    """
    computed_df = df.withColumns(dict(columns))
    output_columns = [quoted(name) for name in computed_df.columns]
    computed_columns = [quoted(name) for name in columns]
    passthrough_columns = [
        name for name in output_columns if name not in computed_columns
    ]
    return computed_df.selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(computed_columns)})))"
    ).selectExpr(*output_columns)


def cast_columns(records: DataFrame) -> DataFrame:
    """Cast any standard amount, rate, term, month and date columns. Invalid values become null."""
    conversions = {
        name: _CONVERSIONS[name](name)
        for name in records.columns
        if name in _CONVERSIONS
    }
    return compute_once(records, conversions) if conversions else records


def apply_schema(df: DataFrame, column_names: str) -> DataFrame:
    """Rename the columns by position from a comma-separated list and cast each to a nullable string."""
    names = parse_names(column_names)
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names).selectExpr(
        *(
            f"if({name} IS NULL, NULL, string({name})) AS {name}"
            for name in map(quoted, names)
        )
    )
