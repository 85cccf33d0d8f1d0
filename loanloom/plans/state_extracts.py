"""Write one Parquet extract per state in a single pass over the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.layout import DECLARED_ORDER
from loanloom.operators.ingest import loan_records
from loanloom.operators.totals import aggregate_funding
from loanloom.sources import tables
from loanloom.sources.extracts import replace_table
from loanloom.sources.scratch import create_scratch_folder

UNKNOWN_STATES_EXTRACT = "OTHER"


def write_state_extracts(
    loans: DataFrame, state_codes: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with one partition per state and return per-state totals of the written data.

    State matching is case-insensitive; loans with an unknown state go to ``OTHER``. The rebalance hint writes
    a small state to a single file and splits a large state across multiple tasks.
    """
    labeled_loans = loans.join(
        state_codes, F.expr("upper(address_state) = state_code"), "left"
    ).selectExpr(
        *DECLARED_ORDER,
        f"coalesce(state_code, '{UNKNOWN_STATES_EXTRACT}') AS extract_name",
    )
    stored = replace_table(
        labeled_loans.hint("rebalance", "extract_name"), output_path, ["extract_name"]
    )
    return aggregate_funding(stored, "extract_name").withColumnRenamed(
        "total", "funded_total"
    )


def all_state_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the exports into state extracts and return the record count and funded total of each."""
    loans = loan_records(tables.loan_feed(spark, data_dir))
    return write_state_extracts(
        loans,
        tables.state_codes(spark, data_dir),
        create_scratch_folder(spark, "extracts"),
    )
