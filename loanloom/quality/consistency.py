"""Detect well-formed values that conflict within a record or across a loan's records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.book.versions import read_all_lines
from loanloom.layout import ORIGIN_COLUMNS
from loanloom.operators.ingest import typed_records
from loanloom.sources import tables

# Predicates that flag an inconsistent record. A rule is skipped if any of its inputs is missing or malformed.
CONTRADICTIONS = {
    "funded_above_request": "funded_amt > loan_amt",
    "principal_above_funding": "open_principal + principal_paid > funded_amt + 0.01",
    "principal_above_payments": "principal_paid > total_paid",
    "repaid_but_open": "loan_status = 'Fully Paid' AND open_principal > 0",
    "paid_before_issue": "last_payment_month < issue_month",
    "paid_after_report": "last_payment_month > as_of_date",
    "issued_after_report": "issue_month > as_of_date",
}
_AMOUNTS = ("loan_amt", "funded_amt", "open_principal", "principal_paid", "total_paid")
_DATES = ("issue_month", "last_payment_month", "as_of_date")

# Terms that are fixed at origination and should match across all of a loan's records.
FIXED_TERMS = ("funded_amt", "int_rate", "term", "installment", "issue_month")


def find_contradictions(lines: DataFrame) -> DataFrame:
    """Return one row per record and violated rule, with the rule name in ``contradiction``."""
    records = typed_records(lines, "loan_id", "loan_status", *_AMOUNTS, *_DATES)
    violations = F.array(
        *(F.when(F.expr(rule), name) for name, rule in CONTRADICTIONS.items())
    )
    return records.select(
        *ORIGIN_COLUMNS, "loan_id", F.explode(violations).alias("contradiction")
    ).dropna()


def inconsistent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export records with inconsistent amounts or dates."""
    return find_contradictions(tables.loan_feed(spark, data_dir))


def find_restated_terms(lines: DataFrame) -> DataFrame:
    """Return one row per loan and fixed term with conflicting values, with the non-null count, minimum and maximum.

    Values are compared after casting, so ``1.2E4`` and ``12000`` are treated as equal. Malformed values are
    ignored.
    """

    def summarize_term(term: str) -> Column:
        return F.expr(
            f"""struct('{term}' AS field_name, count({term}) AS record_count,
                       string(min({term})) AS lowest_value, string(max({term})) AS highest_value)"""
        )

    records = typed_records(lines, "loan_id", *FIXED_TERMS).where("loan_id != ''")
    term_stats = records.groupBy("loan_id").agg(
        F.array(*map(summarize_term, FIXED_TERMS)).alias("terms")
    )
    return term_stats.selectExpr("loan_id", "inline(terms)").where(
        "lowest_value != highest_value"
    )


def restated_loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose amount, rate, term, installment or issue month differs across their records."""
    return find_restated_terms(read_all_lines(spark, data_dir))
