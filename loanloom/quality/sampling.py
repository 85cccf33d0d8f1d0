"""Monetary-unit sampling for audits, which selects loans with probability proportional to their amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.values import TOTAL
from loanloom.layout import ORIGIN_COLUMNS
from loanloom.operators.ingest import typed_records
from loanloom.operators.running import line_block, with_sums_before
from loanloom.sources import tables
from loanloom.sources.scratch import staged


def monetary_unit_sample(
    lines: DataFrame, first_point: int = 100_000, interval: int = 250_000
) -> DataFrame:
    """Return the records where the running funded total, ordered by file and line, reaches a sampling point.

    Points start at ``first_point`` and repeat every ``interval``; ``hits`` counts the points a record covers.
    Sampling is deterministic, so the same exports always produce the same sample.
    """
    if first_point <= 0 or interval <= 0:
        raise ValueError("the first point and the interval must be positive")

    def count_points_sql(total: str) -> str:
        return f"if({total} < {first_point}, 0, ({total} - {first_point}) DIV {interval} + 1)"

    funded_loans = typed_records(lines, "loan_id", "funded_amt").where("funded_amt > 0")
    records = staged(funded_loans.selectExpr(*ORIGIN_COLUMNS, "loan_id", "funded_amt"))
    prefix_sums = with_sums_before(
        records, ["funded_amt"], blocks=["file_name", line_block()], order="line_no"
    )
    running_total_sql = "(funded_amt_before + funded_amt)"
    return prefix_sums.selectExpr(
        *records.columns,
        f"CAST({running_total_sql} AS {TOTAL}) AS running_total",
        f"{count_points_sql(running_total_sql)} - {count_points_sql('funded_amt_before')} AS hits",
    ).where("hits > 0")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of the exported loans for auditing their funded total."""
    return monetary_unit_sample(tables.loan_feed(spark, data_dir))
