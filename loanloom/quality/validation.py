"""Validate records against the field dictionary and the known state codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.text import quoted
from loanloom.functions.values import is_valid
from loanloom.layout import ORIGIN_COLUMNS
from loanloom.operators.ingest import drop_noise_lines, with_fields
from loanloom.sources import tables
from loanloom.sources.extracts import replace_table
from loanloom.sources.scratch import create_scratch_folder


def _first_validation_error(field: Row, value: str) -> Column:
    """Return the first validation error for a field value, or null if it is valid."""
    error = (
        F.expr("if(state_code IS NULL, 'unknown_state', NULL)")
        if field.field_name == "address_state"
        else None
    )
    return (
        F.when(F.expr(f"{value} = ''"), "missing" if field.is_required else None)
        .when(is_valid(value, field.field_kind), error)
        .otherwise("malformed")
    )


def validate_records(
    lines: DataFrame,
    dictionary: Sequence[Row],
    state_codes: DataFrame,
    output_path: str,
) -> DataFrame:
    """Write valid and invalid records to separate partitions in one pass, and return one row per validation error.

    Valid records go to ``verdict=clean`` under the output path, with all of their fields.
    Each invalid record is written once to ``verdict=quarantined``, with its raw line and ``problems``. A value is
    ``missing`` if it is required but empty, ``malformed`` if it does not match its field's type, and
    ``unknown_state`` if it is a state with no exact match in ``state_codes``.
    """
    values = {
        field.field_name: f"get(fields, {index})"
        for index, field in enumerate(dictionary)
    }
    records = (
        with_fields(drop_noise_lines(lines), [field.field_pos for field in dictionary])
        .where("fields IS NOT NULL")
        .join(
            state_codes,
            F.expr(f"{values.get('address_state', 'NULL')} = state_code"),
            "left",
        )
    )
    checks = F.arrays_zip(
        F.lit(list(values)).alias("field_name"),
        F.col("fields").alias("field_value"),
        F.array(
            *(
                _first_validation_error(field, values[field.field_name])
                for field in dictionary
            )
        ).alias("problem"),
    )
    validated = records.withColumn(
        "problems", F.filter(checks, lambda check: check.problem.isNotNull())
    ).selectExpr(
        *ORIGIN_COLUMNS,
        *(f"{value} AS {quoted(name)}" for name, value in values.items()),
        "if(size(problems) = 0, NULL, line) AS line",
        "problems",
        "if(size(problems) = 0, 'clean', 'quarantined') AS verdict",
    )
    stored = replace_table(validated, output_path, ["verdict"])
    return stored.where("verdict = 'quarantined'").selectExpr(
        *ORIGIN_COLUMNS, "inline(problems)"
    )


def field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing, malformed or unknown value in the export records."""
    return validate_records(
        tables.loan_feed(spark, data_dir),
        tables.field_dictionary(spark, data_dir),
        tables.state_codes(spark, data_dir),
        create_scratch_folder(spark, "validated"),
    )
