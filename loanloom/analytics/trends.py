"""Loan book trends: monthly funding, losses by vintage and age, and grade mix drift.

Window functions here run over monthly or quarterly aggregates, so their size depends on the date range, not loan count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import (
    TOTAL,
    grade_rank,
    months_between_dates,
    ratio,
    total,
)
from loanloom.layout import GRADES
from loanloom.operators.ingest import text_records, typed_records
from loanloom.operators.selection import filter_known_states
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint


def parse_issued_loans(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return ``state_code``, ``issue_month`` and ``funded_amt`` for records where all three are valid."""
    records = typed_records(lines, "address_state", "issue_month", "funded_amt")
    return (
        filter_known_states(records, state_codes)
        .selectExpr("state_code", "issue_month", "funded_amt")
        .dropna()
    )


def funding_trend(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute monthly funding by state over the full date range, with a running total and year-over-year ratio."""
    monthly_totals = eager_checkpoint(
        parse_issued_loans(lines, state_codes)
        .groupBy("state_code", "issue_month")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("sum(funded_amt) AS funded_total"),
        )
    )
    date_ranges = monthly_totals.groupBy("state_code").agg(
        F.expr("min(min(issue_month)) OVER () AS earliest"),
        F.expr("max(max(issue_month)) OVER () AS latest"),
    )
    date_spine = date_ranges.selectExpr(
        "state_code",
        "explode(sequence(earliest, latest, INTERVAL 1 MONTH)) AS issue_month",
    )
    month_window = "OVER (PARTITION BY state_code ORDER BY issue_month)"
    return (
        date_spine.join(monthly_totals, ["state_code", "issue_month"], "left")
        .fillna(0, ["record_count", "funded_total"])
        .select(
            "*",
            F.expr(
                f"CAST(sum(funded_total) {month_window} AS {TOTAL}) AS running_total"
            ),
            ratio("funded_total", f"lag(funded_total, 12) {month_window}").alias(
                "yearly_ratio"
            ),
        )
    )


def monthly_funding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly funding by state for the loan feed."""
    return funding_trend(
        tables.loan_feed(spark, data_dir), tables.state_codes(spark, data_dir)
    )


def loss_curves(lines: DataFrame) -> DataFrame:
    """Compute charged-off principal by vintage (issue quarter) and loan age at last payment."""
    records = typed_records(
        lines,
        "issue_month",
        "last_payment_month",
        "loan_status",
        "funded_amt",
        "principal_paid",
    )
    age = F.greatest(
        months_between_dates("issue_month", "last_payment_month"), F.lit(0)
    )
    # Loans that were not charged off get a null age and only contribute to the vintage's funded total.
    totals_by_age = (
        records.where("issue_month IS NOT NULL AND funded_amt > 0")
        .groupBy(
            F.expr("concat(year(issue_month), 'Q', quarter(issue_month)) AS vintage"),
            F.when(F.expr("loan_status = 'Charged Off'"), age).alias("age"),
        )
        .agg(
            F.expr("count(*) AS charged_off_count"),
            total(
                F.expr("greatest(funded_amt - coalesce(principal_paid, 0), 0)")
            ).alias("loss"),
            F.expr("sum(funded_amt) AS funded"),
        )
    )
    cumulative_loss = "sum(loss) OVER (PARTITION BY vintage, age IS NULL ORDER BY age)"
    curves = totals_by_age.select(
        "*",
        F.expr(f"CAST({cumulative_loss} AS {TOTAL}) AS cumulative_loss"),
        ratio(cumulative_loss, "sum(funded) OVER (PARTITION BY vintage)").alias(
            "cumulative_loss_rate"
        ),
    )
    return curves.where("age IS NOT NULL").drop("funded")


def vintage_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative charge-off losses by vintage for the loan feed."""
    return loss_curves(tables.loan_feed(spark, data_dir))


def survival_curves(lines: DataFrame) -> DataFrame:
    """Estimate the cumulative incidence of charge-off and repayment by grade, term and age in months.

    Raw loss rates understate risk in an unseasoned book, whose loans have not had time to default. This uses the
    Aalen-Johansen estimator, which right-censors active loans at their last observed month.
    """
    records = typed_records(
        lines,
        "grade",
        "term",
        "loan_status",
        "issue_month",
        "last_payment_month",
        "as_of_date",
    )
    is_closed = "loan_status IN ('Charged Off', 'Fully Paid')"
    observation_end = (
        f"if({is_closed}, coalesce(last_payment_month, issue_month), as_of_date)"
    )
    counts_by_age = (
        records.withColumn("age", months_between_dates("issue_month", observation_end))
        .where(F.col("grade").isin(*GRADES))
        .where("term IS NOT NULL AND loan_status != '' AND age >= 0")
        .groupBy("grade", F.expr("term AS term_months"), "age")
        .agg(
            F.expr("count(*) AS leaving"),
            F.expr("count_if(loan_status = 'Charged Off') AS charged_off_count"),
            F.expr("count_if(loan_status = 'Fully Paid') AS repaid_count"),
        )
    )
    age_window = "PARTITION BY grade, term_months ORDER BY age"
    prior_window = f"{age_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    survival_prob = f"exp(coalesce(sum(ln(1 - (charged_off_count + repaid_count) / at_risk)) OVER ({prior_window}), 0))"
    return (
        counts_by_age.selectExpr(
            "*", f"sum(leaving) OVER ({age_window} DESC) AS at_risk"
        )
        .selectExpr("*", f"{survival_prob} / at_risk AS weight")
        .selectExpr(
            "grade",
            "term_months",
            "age",
            "at_risk",
            "charged_off_count",
            "repaid_count",
            f"sum(weight * charged_off_count) OVER ({age_window}) AS charged_off_share",
            f"sum(weight * repaid_count) OVER ({age_window}) AS repaid_share",
        )
    )


def loan_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge-off and repayment curves by grade and term for the loan feed."""
    return survival_curves(tables.loan_feed(spark, data_dir))


def compute_grade_psi(lines: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each export quarter's grades against the previous quarter.

    There is one bin per grade and one for all other values. Every bin count is smoothed by adding 0.5, which
    avoids log(0) for empty bins.
    """
    num_bins = len(GRADES) + 1
    binned = text_records(lines, "grade").withColumn(
        "bin", F.coalesce(grade_rank("upper(grade)"), F.lit(0))
    )
    shares = ", ".join(
        f"(count_if(bin = {index}) + 0.5D) / (count(*) + {num_bins / 2}D)"
        for index in range(num_bins)
    )
    quarterly_shares = binned.groupBy("export_quarter").agg(
        F.expr("count(*) AS record_count"), F.expr(f"array({shares}) AS shares")
    )
    with_previous = quarterly_shares.selectExpr(
        "*",
        "lag(export_quarter) OVER (ORDER BY export_quarter) AS previous_quarter",
        "lag(shares) OVER (ORDER BY export_quarter) AS previous_shares",
    )
    psi_terms = "zip_with(shares, previous_shares, (now, before) -> (now - before) * ln(now / before))"
    psi = f"aggregate({psi_terms}, 0D, (so_far, term) -> so_far + term) AS psi"
    return with_previous.selectExpr(
        "export_quarter", "record_count", "previous_quarter", psi
    )


def grade_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarter-over-quarter drift in the loan feed's grade distribution."""
    return compute_grade_psi(tables.loan_feed(spark, data_dir))
