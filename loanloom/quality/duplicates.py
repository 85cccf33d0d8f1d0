"""Detect duplicate loans and re-sent files, which cause double counting in totals.

Lines are compared by SHA-256 digest to avoid shuffling their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import TOTAL, number, total_or_zero
from loanloom.layout import ARRIVAL_ORDER, ORIGIN_COLUMNS, standard_layout
from loanloom.operators.ingest import drop_noise_lines, parse_lines, text_records
from loanloom.operators.skew import join_lookup, with_group_aggregate
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint, staged

_DIGEST = "unhex(sha2(line, 256)) AS digest"
_EARLIEST_FILE_SQL = "min(struct(arrived_at, file_name))"


def find_duplicate_loans(lines: DataFrame) -> DataFrame:
    """Return one row per duplicated loan ID with its distinct version and file counts and excess funded amount.

    A simple count first finds the few duplicated IDs. Distinct counts are then aggregated in two stages, by loan
    and value and then by loan, so the records of a hot key are spread across many tasks.
    """
    parsed = text_records(lines, "loan_id", "funded_amt").where("loan_id != ''")
    records = staged(
        parsed.select(
            "loan_id",
            *ORIGIN_COLUMNS,
            F.expr(_DIGEST),
            number("funded_amt").alias("amount"),
        )
    )
    duplicate_ids = eager_checkpoint(
        records.groupBy("loan_id").count().where("count > 1")
    )
    duplicates = join_lookup(
        records, duplicate_ids, "loan_id", spread_by=ORIGIN_COLUMNS
    ).where("count IS NOT NULL")
    loan_stats = duplicates.groupBy("loan_id").agg(
        F.expr("count(*) AS record_count"),
        F.expr("count(DISTINCT digest) AS version_count"),
        F.expr("count(DISTINCT file_name) AS file_count"),
        F.expr("min(struct(file_name, line_no, amount)) AS first"),
        F.expr("sum(amount) AS funded"),
    )
    return loan_stats.selectExpr(
        "loan_id",
        "record_count",
        "version_count",
        "file_count",
        "first.file_name AS first_file",
        f"CAST(coalesce(funded, 0) - coalesce(first.amount, 0) AS {TOTAL}) AS excess_funded",
    )


def duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans that appear more than once in the exports."""
    return find_duplicate_loans(tables.loan_feed(spark, data_dir))


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Return one row per file that duplicates an earlier arrival, ignoring noise lines and line order.

    A file's fingerprint is its line count and the sums of four 60-bit chunks of its line digests. Sums are
    order-independent, count duplicate lines and support partial aggregation, so no task needs a whole file.
    """
    digests = drop_noise_lines(lines).selectExpr(
        "file_name", "sha2(line, 256) AS digest"
    )
    sums = (
        f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS decimal(28,0)))"
        for start in (1, 16, 31, 46)
    )
    fingerprints = digests.groupBy("file_name").agg(
        F.expr(f"struct(count(*) AS lines, {', '.join(sums)}) AS content")
    )
    arrivals = lines.groupBy("file_name").agg(F.expr("min(arrived_at) AS arrived_at"))
    files = eager_checkpoint(fingerprints.join(arrivals, "file_name"))
    matched = with_group_aggregate(
        files,
        "content",
        "original",
        F.expr(_EARLIEST_FILE_SQL),
        spread_by=["file_name"],
    )
    return matched.where("file_name != original.file_name").selectExpr(
        "file_name",
        "original.file_name AS original_file",
        "content.lines AS line_count",
        "arrived_at",
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file drops that duplicate an earlier file under a different name."""
    return find_resent_files(tables.loan_drops(spark, data_dir))


def find_repeated_lines(lines: DataFrame) -> DataFrame:
    """For each file with lines seen in an earlier file, return their count, funded total, main source and share.

    This detects partial duplicates, such as a file re-sent with a few corrected lines. Each line is
    attributed to the first file that contained it, which avoids pairwise file comparisons.
    """
    parsed = parse_lines(drop_noise_lines(lines), standard_layout(["funded_amt"]))
    digests = staged(
        parsed.select(
            *ARRIVAL_ORDER, F.expr(_DIGEST), number("funded_amt").alias("amount")
        )
    )
    matched = with_group_aggregate(
        digests,
        "digest",
        "source",
        F.expr(_EARLIEST_FILE_SQL),
        spread_by=ORIGIN_COLUMNS,
    )
    source_stats = matched.groupBy(
        "file_name", F.expr("nullif(source.file_name, file_name) AS source_file")
    ).agg(F.expr("count(*) AS lines"), F.expr("sum(amount) AS funded"))
    file_stats = source_stats.groupBy("file_name").agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("sum(if(source_file IS NULL, 0, lines)) AS repeated_count"),
        total_or_zero(F.expr("if(source_file IS NULL, NULL, funded)")).alias(
            "repeated_funded"
        ),
        F.expr(
            "min(if(source_file IS NULL, NULL, struct(-lines, source_file))).source_file AS main_source"
        ),
    )
    return file_stats.where("repeated_count > 0").selectExpr(
        "*", "repeated_count / line_count AS repeated_share"
    )


def partly_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file drops that repeat any lines from earlier files, with the double-counted amount."""
    return find_repeated_lines(tables.loan_drops(spark, data_dir))
