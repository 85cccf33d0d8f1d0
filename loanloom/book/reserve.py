"""Loss reserve: open principal expected to be charged off, estimated from the book's monthly status transitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.book.history import MONTH_ENDS, get_snapshots_as_of
from loanloom.book.versions import read_all_lines
from loanloom.functions.values import total
from loanloom.sources.scratch import eager_checkpoint

ACTIVE_STATUSES = ("Current", "Grace Period", "Late")
STATUSES = (*ACTIVE_STATUSES, "Fully Paid", "Charged Off")
HORIZON_MONTHS = 12


def _compute_charge_off_probabilities(
    status_sequences: DataFrame, horizon_months: int
) -> dict[str, float]:
    """Return the charge-off probability for each active status. Collects at most 15 transition counts."""
    transitions_sql = "transform(course, (status, month) -> named_struct('old', status, 'new', get(course, month + 1)))"
    transitions = (
        status_sequences.selectExpr("loans", f"inline({transitions_sql})")
        .where(F.col("old").isin(*ACTIVE_STATUSES) & F.col("new").isNotNull())
        .groupBy("old", "new")
        .sum("loans")
    )
    counts = np.zeros((len(STATUSES), len(STATUSES)))
    for from_status, to_status, loan_count in transitions.collect():
        counts[STATUSES.index(from_status), STATUSES.index(to_status)] = loan_count
    counts += np.diag(counts.sum(axis=1) == 0)
    probabilities = np.linalg.matrix_power(
        counts / counts.sum(axis=1, keepdims=True), horizon_months
    )
    return dict(
        zip(ACTIVE_STATUSES, probabilities[:, STATUSES.index("Charged Off")].tolist())
    )


def compute_loss_reserve(
    lines: DataFrame,
    month_ends: Sequence[date] = MONTH_ENDS,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute the reserve by state and status for active loans with open principal at the last month end.

    Transitions of all loans between consecutive month ends define a Markov chain. Terminal statuses, and those with
    no observed outgoing transitions, are absorbing. A single pass aggregates loans into counts per status sequence.
    """
    loans = get_snapshots_as_of(
        lines, month_ends, "loan_status", "open_principal", "address_state"
    ).selectExpr(
        f"transform(standings.loan_status, status -> if(status IN {STATUSES}, status, NULL)) AS course",
        "element_at(standings, -1) AS last",
    )
    is_at_risk = f"last.loan_status IN {ACTIVE_STATUSES} AND last.open_principal > 0"
    status_sequences = eager_checkpoint(
        loans.groupBy(
            "course",
            F.expr(
                f"if({is_at_risk}, upper(last.address_state), NULL) AS address_state"
            ),
        ).agg(
            F.count("*").alias("loans"),
            F.sum("last.open_principal").alias("open_principal"),
        )
    )
    probabilities = _compute_charge_off_probabilities(status_sequences, horizon_months)
    probability_col = F.coalesce(
        *(
            F.when(F.col("loan_status") == status, value)
            for status, value in probabilities.items()
        )
    )
    return (
        status_sequences.where("address_state IS NOT NULL")
        .groupBy("address_state", F.element_at("course", -1).alias("loan_status"))
        .agg(
            F.sum("loans").alias("loan_count"),
            total("open_principal").alias("open_total"),
        )
        .withColumn("charge_off_chance", probability_col)
        .withColumn("reserve", F.expr("double(open_total) * charge_off_chance"))
    )


def charge_off_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open principal expected to be charged off within a year, by state and status."""
    return compute_loss_reserve(read_all_lines(spark, data_dir))
