"""Reconcile parsed totals against the sender's control totals in each file's footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import TOTAL, number, total_or_zero
from loanloom.layout import FOOTER_MARKER, POLICY_CODES, standard_layout
from loanloom.operators.ingest import parse_lines
from loanloom.sources import tables


def _policy_code_aggregate(code: str) -> Column:
    """Build a per-file aggregate for a policy code: its last footer's control total and the parsed count and total."""
    footer_prefix = f"{FOOTER_MARKER} {code}:"
    is_footer = F.startswith("line", F.lit(footer_prefix))
    control_total = F.when(is_footer, number(f"substr(line, {len(footer_prefix) + 1})"))
    has_code = F.expr(f"reason IS NULL AND policy_code = '{code}'")
    return F.struct(
        F.lit(code).alias("policy_code"),
        F.max_by(control_total, F.when(is_footer, F.col("line_no")))
        .cast(TOTAL)
        .alias("stated_total"),
        F.count_if(has_code).alias("parsed_count"),
        total_or_zero(F.when(has_code, number("funded_amt"))).alias("parsed_total"),
    )


def reconcile_footers(lines: DataFrame) -> DataFrame:
    """Return one row per file and policy code, with a ``verdict`` of ``match``, ``mismatch`` or ``no_footer``.

    Footers and records are aggregated in a single pass to avoid a join.
    """
    parsed = parse_lines(lines, standard_layout(["funded_amt", "policy_code"]))
    file_totals = parsed.groupBy("file_name").agg(
        F.array(*map(_policy_code_aggregate, POLICY_CODES)).alias("codes")
    )
    return file_totals.selectExpr("file_name", "inline(codes)").selectExpr(
        "*",
        f"CAST(parsed_total - stated_total AS {TOTAL}) AS difference",
        """CASE WHEN stated_total IS NULL THEN 'no_footer'
                WHEN stated_total = parsed_total THEN 'match'
                ELSE 'mismatch' END AS verdict""",
    )


def footer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export's parsed totals per policy code with its footer control totals."""
    return reconcile_footers(tables.loan_feed(spark, data_dir))
