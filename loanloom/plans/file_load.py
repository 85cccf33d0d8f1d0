"""All-or-nothing file loading: a file with a short line may be truncated, so the whole file is rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.layout import NAME_ORDER, ORIGIN_COLUMNS
from loanloom.operators import ingest
from loanloom.operators.ingest import Reading
from loanloom.operators.skew import join_lookup
from loanloom.sources import tables
from loanloom.sources.extracts import parquet_sink_overwrite
from loanloom.sources.scratch import eager_checkpoint, create_scratch_folder, staged


def load_whole_files(
    lines: DataFrame,
    output_path: str,
    reading: Reading = Reading.LEGACY,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a table with the records from files that have no short lines, and return per-file statistics.

    With ``strict``, a short line fails the job before the table is modified, with an error identifying the line.
    """
    parsed_df = ingest.parse_lines(lines, reading=reading, strict=strict)
    parsed_df = staged(parsed_df.selectExpr(*ORIGIN_COLUMNS, "reason", *NAME_ORDER))
    file_stats = eager_checkpoint(
        parsed_df.groupBy("file_name").agg(
            F.expr("count_if(reason != 'short') AS noise_count"),
            F.expr("count_if(reason = 'short') AS short_count"),
            F.expr("count_if(reason IS NULL) AS record_count"),
            F.expr("min(line_no) FILTER (WHERE reason = 'short') AS first_short_line"),
        )
    )
    failed_files = file_stats.where("short_count > 0").select(
        "file_name", "short_count"
    )
    flagged_df = join_lookup(
        ingest.filter_accepted(parsed_df),
        failed_files,
        "file_name",
        spread_by=["line_no"],
    )
    parquet_sink_overwrite(
        flagged_df.where("short_count IS NULL").drop("short_count"), output_path
    )
    return file_stats.selectExpr(
        "*",
        "record_count > 0 AS has_rows",
        "if(short_count = 0, record_count, 0) AS loaded_count",
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file drops and return each file's counts of noise lines, short lines, records and loaded records."""
    return load_whole_files(
        tables.loan_drops(spark, data_dir), create_scratch_folder(spark, "loaded")
    )
