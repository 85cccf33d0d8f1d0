"""Borrower analytics: entity resolution across loans and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.components import connected_components
from loanloom.operators.ingest import text_records
from loanloom.operators.skew import task_group, with_group_aggregate
from loanloom.sources import tables
from loanloom.sources.scratch import staged

# Composite match key that identifies a borrower when the member id does not.
PROFILE_FIELDS = ("zip_prefix", "first_credit_month", "annual_income", "emp_title")

# A theta sketch with 2^14 entries is exact up to that many members, and has a standard error of 0.8% above that.
MEMBER_SKETCH_LG_K = 14


def link_borrowers(lines: DataFrame) -> DataFrame:
    """Return one row per loan with its ``borrower_id`` (the borrower's smallest loan id) and the borrower's loan count.

    Loans that share a member id or a complete profile belong to the same borrower, and matches are
    transitive. Each loan is linked only to the smallest loan id with the same match key, so the number of
    edges for a hot key is linear in its loans rather than quadratic.
    """
    records = text_records(lines, "loan_id", "member_id", *PROFILE_FIELDS).withColumn(
        "emp_title", F.lower("emp_title")
    )
    # Values never contain a newline, so profile keys cannot collide with each other or with a member id.
    profile_key = " || '\n' || ".join(f"nullif({name}, '')" for name in PROFILE_FIELDS)
    valid_records = records.where("loan_id != ''")
    loans = staged(
        valid_records.selectExpr(
            "loan_id",
            "line_no",
            f"array(nullif(member_id, ''), {profile_key}) AS traits",
        )
    )
    match_keys = loans.selectExpr(
        "loan_id", "line_no", "explode(traits) AS trait"
    ).dropna()
    edges = with_group_aggregate(
        match_keys,
        "trait",
        "first_loan",
        F.min("loan_id"),
        spread_by=["loan_id", "line_no"],
    )
    parents = connected_components(edges.select("loan_id", "first_loan"))

    candidates = loans.selectExpr("loan_id", "loan_id AS parent").union(parents)
    borrowers = staged(
        candidates.groupBy("loan_id").agg(F.expr("min(parent) AS borrower_id"))
    )
    with_counts = with_group_aggregate(
        borrowers, "borrower_id", "loan_count", F.count("*"), spread_by=["loan_id"]
    )
    return with_counts.select("loan_id", "borrower_id", "loan_count")


def borrower_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each loan in the loan feed to a borrower."""
    return link_borrowers(tables.loan_feed(spark, data_dir))


def estimate_distinct_members(lines: DataFrame) -> DataFrame:
    """Estimate the distinct member count for each export quarter and cumulatively through that quarter.

    The cumulative count merges one sketch per quarter. Theta sketches depend only on the set of ids, so neither
    duplicates nor record order affect an estimate.
    """
    union_sql = f"theta_union_agg(sketch, {MEMBER_SKETCH_LG_K})"
    quarterly_sketches = (
        text_records(lines, "member_id")
        .where("member_id != ''")
        .groupBy("export_quarter", task_group())
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"theta_sketch_agg(member_id, {MEMBER_SKETCH_LG_K}) AS sketch"),
        )
        .groupBy("export_quarter")
        .agg(F.expr("sum(records) AS record_count"), F.expr(f"{union_sql} AS sketch"))
    )
    return quarterly_sketches.selectExpr(
        "export_quarter",
        "record_count",
        "theta_sketch_estimate(sketch) AS members",
        f"theta_sketch_estimate({union_sql} OVER (ORDER BY export_quarter)) AS members_to_date",
    )


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quarterly and cumulative distinct member counts for the loan feed."""
    return estimate_distinct_members(tables.loan_feed(spark, data_dir))
