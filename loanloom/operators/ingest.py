"""Parse export lines into loan records.

Every operator takes a DataFrame with a ``line`` column, passes its other columns through, needs no shuffle
and supports both batch and streaming input. Each line is either accepted as a record or rejected:

* a *noise* line is empty, or contains a header or footer marker anywhere;
* a *short* line has fewer than 52 fields in the selected parse mode;
* any other line is a record, whose values are cleaned and may be empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import splitting
from loanloom.functions.text import (
    cleaned_list_sql,
    cleaned_sql,
    comma_repaired_sql,
    quoted,
)
from loanloom.layout import (
    LOAN_LAYOUT,
    NAME_ORDER,
    NOISE_MARKERS,
    ORIGIN_COLUMNS,
    RECORD_WIDTH,
    Layout,
    standard_layout,
)
from loanloom.operators.columns import compute_once, cast_columns


class Reading(StrEnum):
    """How a line is split into fields."""

    # Quote-aware: commas in free text do not shift fields or corrupt values.
    CSV = "csv"
    # Repairs commas, then splits before each opening quote. A job title like "RN," shifts the later fields
    # and "own,joint" becomes "owjoint", but existing reports and the archive depend on this behaviour.
    LEGACY = "legacy"


_SPLITTERS = {
    Reading.CSV: (splitting.csv_parts, splitting.csv_list),
    Reading.LEGACY: (splitting.legacy_parts, splitting.legacy_list),
}


def noise_reason(markers: Mapping[str, str] = NOISE_MARKERS) -> Column:
    """Return ``empty`` for a null or empty line, otherwise the name of the first matching marker, or null."""
    line = F.col("line")
    reason = F.when(line.isNull() | (line == ""), "empty")
    for name, marker in markers.items():
        reason = reason.when(line.contains(marker), name)
    return reason


def drop_noise_lines(
    lines: DataFrame, markers: Mapping[str, str] = NOISE_MARKERS
) -> DataFrame:
    """Drop empty, header and footer lines."""
    return lines.where(F.isnull(noise_reason(markers)))


def repair_commas(lines: DataFrame) -> DataFrame:
    """Apply the legacy comma repair to whole lines, producing the text that the legacy parser splits."""
    return lines.withColumn("line", F.expr(comma_repaired_sql("line")))


def with_fields(
    lines: DataFrame,
    positions: Sequence[int],
    reading: Reading = Reading.CSV,
    clean: bool = True,
) -> DataFrame:
    """Add ``fields``, an array of the values at the given positions, or null if the line is short.

    Positions past the end of a line yield empty strings. Each line is split once, regardless of downstream filters.
    """
    split_line, select_parts = _SPLITTERS[Reading(reading)]
    last_required = RECORD_WIDTH - 1
    split_df = lines.withColumn(
        "fields", split_line("line", max([last_required, *positions]) + 1)
    )
    selected_df = split_df.withColumn(
        "fields", select_parts("fields", positions, last_required)
    )
    return compute_once(
        selected_df,
        {
            "fields": F.split(
                F.expr(cleaned_list_sql("fields") if clean else "fields"), "\n"
            )
        },
    )


def expand_fields(df: DataFrame, layout: Layout) -> DataFrame:
    """Expand the ``fields`` array into one column per layout field."""
    columns = (
        f"get(fields, {index}) AS {quoted(name)}" for index, name in enumerate(layout)
    )
    return df.selectExpr("* EXCEPT (fields)", *columns)


def extract_fields(
    lines: DataFrame, layout: Layout = LOAN_LAYOUT, reading: Reading = Reading.CSV
) -> DataFrame:
    """Add the layout's fields without cleaning them. Fields are null for short lines and non-null otherwise."""
    return expand_fields(
        with_fields(lines, list(layout.values()), reading, clean=False), layout
    )


def clean_fields(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove double quotes and percent signs from the columns, and trim them."""
    return df.withColumns({name: F.expr(cleaned_sql(quoted(name))) for name in columns})


def drop_incomplete(
    df: DataFrame, required: Iterable[str] = ("funded_amt",)
) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings are kept."""
    return df.dropna(subset=[quoted(name) for name in required])


def parse_lines(
    lines: DataFrame,
    layout: Layout = LOAN_LAYOUT,
    reading: Reading = Reading.CSV,
    strict: bool = False,
) -> DataFrame:
    """Parse each line into one row, for jobs that need accepted and rejected lines from a single pass.

    Accepted records have cleaned fields and a null ``reason``. Rejected lines have ``empty``, ``header``,
    ``footer`` or ``short`` as their reason. With ``strict``, a short line fails the job with an error that
    identifies the line.
    """
    on_short = F.lit("short")
    if strict:
        location = F.concat_ws(
            ":", *(name for name in ORIGIN_COLUMNS if name in lines.columns)
        )
        on_short = F.raise_error(
            F.format_string("short line at %s: %s", location, "line")
        )
    reason = noise_reason().when(F.isnull("fields"), on_short)
    return expand_fields(
        with_fields(lines, list(layout.values()), reading).withColumn("reason", reason),
        layout,
    )


def without_record_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line`` to null for accepted records, making the parsed data cheaper to cache or store."""
    return parsed_df.withColumn(
        "line", F.expr("CASE WHEN reason IS NOT NULL THEN line END")
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records, without the ``line`` and ``reason`` columns."""
    return parsed_df.where("reason IS NULL").drop("line", "reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with any available source metadata, their raw text and the rejection reason."""
    origin_columns = [
        name for name in (*ORIGIN_COLUMNS, "arrived_at") if name in parsed_df.columns
    ]
    return parsed_df.where("reason IS NOT NULL").select(
        *origin_columns, "line", "reason"
    )


def records(
    lines: DataFrame, layout: Layout = LOAN_LAYOUT, reading: Reading = Reading.CSV
) -> DataFrame:
    """Drop noise and short lines, and add the layout's cleaned fields as columns.

    Fields beyond the 52 required ones are optional, and are null when empty or missing.
    """
    split_df = with_fields(drop_noise_lines(lines), list(layout.values()), reading)
    records_df = expand_fields(split_df.where(F.isnotnull("fields")), layout)
    optional = [name for name, position in layout.items() if position >= RECORD_WIDTH]
    return (
        records_df.replace("", None, subset=[quoted(name) for name in optional])
        if optional
        else records_df
    )


def loan_records(lines: DataFrame, reading: Reading = Reading.CSV) -> DataFrame:
    """Parse lines into loan records with nine string columns in ``NAME_ORDER``."""
    return records(lines, LOAN_LAYOUT, reading).selectExpr(*NAME_ORDER)


def text_records(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse records in CSV mode, with the given standard fields as cleaned strings."""
    return records(lines, standard_layout(fields))


def typed_records(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse records in CSV mode, drop ``line`` and cast the given standard fields to their types."""
    return cast_columns(text_records(lines, *fields).drop("line"))
