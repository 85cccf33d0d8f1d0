"""Load a quarter's export files into the ``loan_feed`` table that the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.skew import join_lookup
from loanloom.sources import tables
from loanloom.sources.extracts import parquet_sink_append
from loanloom.sources.filesystem import FileSystem
from loanloom.sources.scratch import eager_checkpoint
from loanloom.sources.text import export_lines


def _fingerprint_files(lines: DataFrame, output_column: str) -> DataFrame:
    """Fingerprint each file by its line count and a hash of its numbered lines."""
    fingerprint = F.expr(
        "struct(count(*) AS lines, bit_xor(xxhash64(line_no, line)) AS digest)"
    )
    return lines.groupBy("file_name").agg(fingerprint.alias(output_column))


def load_export(
    spark: SparkSession, input_path: str, data_dir: str, quarter: str
) -> None:
    """Append the numbered lines of export files to ``loan_feed``, naming each file ``<quarter>/<basename>``.

    Files that are already loaded are skipped. Raises ``ValueError`` and loads nothing if a file was previously
    loaded with different content, or if two input files share a name.
    """
    path = tables.table_path(data_dir, "loan_feed")
    file_name = F.concat_ws(
        "/", F.lit(quarter), F.substring_index("file_name", "/", -1)
    )
    lines = export_lines(spark, input_path).withColumn("file_name", file_name)
    if (
        duplicate_file := lines.where("line_no = 1")
        .groupBy("file_name")
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(f"several files would be loaded as {duplicate_file.file_name}")
    if FileSystem(spark, path).exists(path):
        existing_lines = tables.loan_feed(spark, data_dir).where(
            F.col("export_quarter") == quarter
        )
        loaded_files = _fingerprint_files(lines, "offered").join(
            _fingerprint_files(
                existing_lines.withColumn("file_name", file_name), "stored"
            ),
            "file_name",
        )
        loaded_files = eager_checkpoint(loaded_files)
        if changed_file := loaded_files.where("offered != stored").first():
            raise ValueError(
                f"{changed_file.file_name} has been loaded before, with other lines"
            )
        lines = join_lookup(
            lines, loaded_files, "file_name", spread_by=["line_no"]
        ).where("stored IS NULL")
    parquet_sink_append(
        lines.select(
            "file_name", "line_no", F.lit(quarter).alias("export_quarter"), "line"
        ),
        path,
    )
