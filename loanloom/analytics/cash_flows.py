"""Loan cash flow analytics: runoff projections, implied interest rates and realized yields."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import TOTAL, months_between_dates, total
from loanloom.layout import GRADES, ORIGIN_COLUMNS
from loanloom.operators.ingest import typed_records
from loanloom.sources import tables

# Conversion factor between an annual percentage and a monthly rate.
ANNUAL_PERCENT_DIVISOR = 1200

NEWTON_STEPS = 6

# Bisection solves for the log of the monthly growth factor. The ratio of two totals never exceeds e^64,
# and this many steps leave an error far below double precision.
_LOG_GROWTH_LIMIT = 64
_BISECTION_STEPS = 80


def project_runoff(lines: DataFrame) -> DataFrame:
    """Project total monthly interest, principal and closing balance for current loans until payoff.

    Interest is rounded to cents every month, so there is no closed form. Each task amortizes its loans in
    vectorized batches, using integer cents, and emits one row per batch and month rather than one per payment.
    """
    active_loans = typed_records(
        lines, "loan_status", "term", "open_principal", "installment", "int_rate"
    ).where(
        "loan_status = 'Current' AND term > 0 AND open_principal > 0 AND installment > 0 AND int_rate BETWEEN 0 AND 100"
    )
    loans_in_cents = active_loans.selectExpr(
        "bigint(open_principal * 100) AS balance",
        "bigint(installment * 100) AS installment",
        "bigint(int_rate * 100) AS rate",
        "bigint(term) AS term",
    )
    sum_cols = ("interest_total", "principal_total", "closing_balance")

    # Nested so that it is pickled by value and executors do not need this package installed.
    def amortize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def exact_sum(cents: np.ndarray) -> Decimal:
            return Decimal(
                (int((cents >> 32).sum()) << 32) + int((cents & 0xFFFFFFFF).sum())
            ).scaleb(-2)

        divisor = ANNUAL_PERCENT_DIVISOR * 100
        schema = pa.schema(
            [
                ("month_no", pa.int32()),
                ("loan_count", pa.int64()),
                *((name, pa.decimal128(28, 2)) for name in sum_cols),
            ]
        )
        for batch in batches:
            loans = np.stack([column.to_numpy() for column in batch.columns])
            monthly_rows = []
            while loans.size:
                month_no = len(monthly_rows) + 1
                balance, installment, rate, term = loans
                # Divide first to avoid int64 overflow on the largest amounts.
                quotient, remainder = np.divmod(balance, divisor)
                interest = (
                    quotient * rate + (remainder * rate + divisor // 2) // divisor
                )
                principal = np.where(
                    term == month_no,
                    balance,
                    np.clip(installment - interest, 0, balance),
                )
                balance -= principal
                row_values = (
                    month_no,
                    len(balance),
                    *map(exact_sum, (interest, principal, balance)),
                )
                monthly_rows.append(dict(zip(schema.names, row_values)))
                loans = loans.compress(balance > 0, axis=1)
            yield pa.RecordBatch.from_pylist(monthly_rows, schema)

    partial_schema = ", ".join(
        ["month_no int", "loan_count bigint", *(f"{name} {TOTAL}" for name in sum_cols)]
    )
    return (
        loans_in_cents.mapInArrow(amortize, partial_schema)
        .groupBy("month_no")
        .agg(
            F.expr("sum(loan_count) AS loan_count"),
            *(total(name).alias(name) for name in sum_cols),
        )
    )


def amortization_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly cash flows for the current loans in the loan feed."""
    return project_runoff(tables.loan_feed(spark, data_dir))


def solve_implied_rates(lines: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Solve for the annual rate implied by each loan's installments and amount, and compare it with the stated rate.

    The installment per unit of principal is an increasing, convex function of the rate, with a slope between 1/2 and 1.
    Newton's method, started above the root, therefore converges to full precision in a few steps for any loan.
    """
    records = typed_records(
        lines, "loan_id", "term", "funded_amt", "installment", "int_rate"
    )
    solvable = records.where(
        "installment > 0 AND installment <= funded_amt AND funded_amt < term * installment"
    )
    loans = solvable.selectExpr(
        *ORIGIN_COLUMNS,
        "loan_id",
        "int_rate AS stated_rate",
        "term",
        "double(installment) / double(funded_amt) AS payment",
        "double(term * installment - funded_amt) / double(funded_amt) AS surplus",
    )
    # The tangent at 0 and the payment both give upper bounds on the root; simple interest gives a lower bound.
    loans = loans.selectExpr("*", "least(payment, 2 * surplus / (term + 1)) AS rate")
    discount = "-expm1(-term * log1p(rate))"
    derivative = f"(1 - term * rate * (1 / {discount} - 1) / (1 + rate)) / {discount}"
    newton_step = F.expr(
        f"greatest(surplus / term, rate - (rate / {discount} - payment) / greatest(0.5D, {derivative}))"
    )
    for _ in range(NEWTON_STEPS):
        loans = loans.withColumn("rate", newton_step)
    return loans.selectExpr(
        *ORIGIN_COLUMNS,
        "loan_id",
        "stated_rate",
        f"{ANNUAL_PERCENT_DIVISOR} * rate AS implied_rate",
        f"abs({ANNUAL_PERCENT_DIVISOR} * rate - stated_rate) > {tolerance}D AS disagrees",
    )


def implied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute implied rates for the loan feed and flag mismatches with the stated rate."""
    return solve_implied_rates(tables.loan_feed(spark, data_dir))


def compute_irr_by_grade(lines: DataFrame) -> DataFrame:
    """Compute the internal rate of return (IRR) of closed loans by grade, including losses.

    Assumes level payments, with the remainder received in the final payment. Loans with the same duration
    aggregate into one such schedule, so a grade's equation has at most one term per duration:
    typically a few dozen, and never more than the 2,400 months in the valid date range.
    """
    fields = (
        "grade",
        "loan_status",
        "issue_month",
        "last_payment_month",
        "funded_amt",
        "installment",
        "total_paid",
    )
    closed_loans = (
        typed_records(lines, *fields)
        .where(F.col("grade").isin(*GRADES))
        .where(
            "loan_status IN ('Fully Paid', 'Charged Off') AND issue_month IS NOT NULL"
        )
        .where("funded_amt > 0 AND installment > 0 AND total_paid > 0")
        .withColumn(
            "months",
            F.greatest(
                months_between_dates("issue_month", "last_payment_month"), F.lit(1)
            ),
        )
    )
    duration_totals = closed_loans.groupBy("grade", "months").agg(
        F.expr("count(*) AS loans"),
        F.expr("sum(funded_amt) AS funded"),
        F.expr("sum(total_paid) AS paid"),
        F.expr("sum(least(double(installment), double(total_paid) / months)) AS level"),
    )
    grade_flows = duration_totals.groupBy("grade").agg(
        F.expr("sum(loans) AS loan_count"),
        total("funded").alias("funded_total"),
        total("paid").alias("paid_total"),
        F.expr(
            "sort_array(collect_list(struct(months, level, double(paid) - (months - 1) * level AS rest))) AS flows"
        ),
    )
    annuity_factor = "if(guess = 0, flow.months - 1, -expm1((1 - flow.months) * guess) / expm1(guess))"
    flow_present_value = (
        f"flow.level * {annuity_factor} + flow.rest * exp(-flow.months * guess)"
    )
    present_value = (
        f"aggregate(flows, 0D, (so_far, flow) -> so_far + {flow_present_value})"
    )
    log_growth = f"""aggregate(sequence(1, {_BISECTION_STEPS}), 0D,
        (guess, step) -> guess + signum({present_value} - funded_total) * {_LOG_GROWTH_LIMIT} / power(2, step))"""
    return grade_flows.withColumn(
        "yearly_yield", F.expr(f"{ANNUAL_PERCENT_DIVISOR} * expm1({log_growth})")
    ).drop("flows")


def realized_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realized annual yield by grade for the closed loans in the loan feed."""
    return compute_irr_by_grade(tables.loan_feed(spark, data_dir))
