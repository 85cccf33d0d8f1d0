"""Report the values that would change if the ingest switched from legacy to quote-aware CSV parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import LOAN_LAYOUT, ORIGIN_COLUMNS
from loanloom.operators.ingest import Reading, drop_noise_lines, with_fields
from loanloom.sources import tables


def compare_parse_modes(lines: DataFrame) -> DataFrame:
    """Return one row per line and field where the parse modes differ. A line too short for a mode has nulls there.

    Both modes are evaluated on the same row, so no join or shuffle is needed.
    """
    parsed = drop_noise_lines(lines)
    for mode in Reading:
        parsed = with_fields(
            parsed, list(LOAN_LAYOUT.values()), mode
        ).withColumnRenamed("fields", mode.value)
    mismatches = parsed.where("legacy IS DISTINCT FROM csv")
    stack_args = ", ".join(
        f"'{name}', legacy[{index}], csv[{index}]"
        for index, name in enumerate(LOAN_LAYOUT)
    )
    unpivot_sql = f"stack({len(LOAN_LAYOUT)}, {stack_args}) AS (field_name, legacy_value, csv_value)"
    return mismatches.selectExpr(*ORIGIN_COLUMNS, unpivot_sql).where(
        "legacy_value IS DISTINCT FROM csv_value"
    )


def parse_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export value that differs between parse modes."""
    return compare_parse_modes(tables.loan_feed(spark, data_dir))
