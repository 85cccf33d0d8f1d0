"""Detect schema drift in file headers and parse files whose column positions differ from the standard layout.

A file's header is its first line with a field equal to ``member_id`` after cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.splitting import cleaned_csv_fields, verbatim_csv_fields
from loanloom.functions.text import cleaned_sql
from loanloom.layout import HEADER_MARKER, LOAN_LAYOUT, ORIGIN_COLUMNS
from loanloom.operators.columns import compute_once
from loanloom.operators.ingest import drop_noise_lines, expand_fields, with_fields
from loanloom.operators.skew import join_lookup
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint

# Cheap prefilter that avoids splitting most lines: in a header, the marker's underscore is followed by "i" or by
# a character that cleaning removes.
_HEADER_PREFILTER = (
    """contains(line, '_i') OR contains(line, '_"') OR contains(line, '_%')"""
)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file that has a header, with the cleaned header fields as ``names``."""
    candidates = compute_once(
        lines.where(_HEADER_PREFILTER), {"names": cleaned_csv_fields("line")}
    )
    headers = candidates.where(F.array_contains("names", HEADER_MARKER))
    return headers.groupBy("file_name").agg(F.expr("min_by(names, line_no) AS names"))


def find_header_drift(lines: DataFrame, dictionary: Sequence[Row]) -> DataFrame:
    """Return one row per ``missing``, ``extra`` or ``moved`` field in each file, and one per ``no_header`` file."""
    expected_positions = F.map_from_arrays(
        F.lit([field.field_name for field in dictionary]).cast("array<string>"),
        F.lit([field.field_pos for field in dictionary]).cast("array<bigint>"),
    )
    files = (
        lines.select("file_name")
        .distinct()
        .join(extract_file_headers(lines), "file_name", "left")
    )
    names_sql = "if(names IS NULL, array(''), array_union(array_remove(names, ''), map_keys(expected)))"
    fields = files.withColumn("expected", expected_positions).selectExpr(
        "*", f"explode({names_sql}) AS field_name"
    )
    compared = fields.selectExpr(
        "*",
        "if(names IS NULL, NULL, try_element_at(expected, field_name)) AS expected_pos",
        "nullif(array_position(names, field_name), 0) - 1 AS found_pos",
    )
    drift = """CASE WHEN names IS NULL THEN 'no_header'
                    WHEN found_pos IS NULL THEN 'missing'
                    WHEN expected_pos IS NULL THEN 'extra'
                    WHEN found_pos != expected_pos THEN 'moved' END AS drift"""
    return compared.selectExpr(
        "file_name", "field_name", drift, "expected_pos", "found_pos"
    ).where("drift IS NOT NULL")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each export's header and the field dictionary."""
    return find_header_drift(
        tables.loan_feed(spark, data_dir), tables.field_dictionary(spark, data_dir)
    )


def parse_records_by_header(lines: DataFrame) -> DataFrame:
    """Parse the nine fields of each record using the column positions from its file's header.

    Fields missing from the header are null, and headerless files use the standard layout. A line is a
    record if it is non-empty at the last position read. The lookup contains only files with a nonstandard
    layout, and only their lines use the slower split that supports arbitrary layouts.
    """
    header_positions = ", ".join(
        f"int(nullif(array_position(names, '{name}'), 0)) - 1" for name in LOAN_LAYOUT
    )
    standard_positions = ", ".join(map(str, LOAN_LAYOUT.values()))
    layouts = extract_file_headers(lines).selectExpr(
        "file_name", f"array({header_positions}) AS positions"
    )
    nonstandard_layouts = eager_checkpoint(
        layouts.where(f"positions != array({standard_positions})")
    )

    with_positions = join_lookup(
        drop_noise_lines(lines), nonstandard_layouts, "file_name", spread_by=["line_no"]
    )
    routed_lines = compute_once(
        with_positions,
        {
            "line": F.expr("if(positions IS NULL, line, NULL)"),
            "cells": verbatim_csv_fields("if(positions IS NULL, NULL, line)"),
        },
    )
    values_sql = (
        f"transform(positions, position -> {cleaned_sql('get(cells, position)')})"
    )
    mapped = f"if(get(cells, array_max(positions)) != '', {values_sql}, NULL)"
    parsed = with_fields(routed_lines, list(LOAN_LAYOUT.values()))
    records = parsed.selectExpr(
        *ORIGIN_COLUMNS, f"coalesce(fields, {mapped}) AS fields"
    ).where("fields IS NOT NULL")
    return expand_fields(records, LOAN_LAYOUT)


def header_mapped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all export records in a single table, regardless of each file's column order."""
    return parse_records_by_header(tables.loan_feed(spark, data_dir))
