"""The two batch jobs on a quarterly export: the funding report with its CSV extract, and the Parquet extract.

    output/
      quarantine/        rejected lines with their file, line number and reason
      policy_audit/      records with an invalid policy code, with their file and line number
      csv_extract/       the state's records: no header, columns in NAME_ORDER
      parquet_extract/   the state's records: Snappy Parquet, columns in DECLARED_ORDER

Each run overwrites its output folders. The export is read and parsed once, regardless of how many jobs run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.text import equals_ignoring_case
from loanloom.functions.values import number
from loanloom.layout import (
    DECLARED_ORDER,
    DEFAULT_POLICY_CODE,
    DEFAULT_STATE,
    NAME_ORDER,
    parse_names,
)
from loanloom.operators import ingest
from loanloom.operators.columns import apply_schema
from loanloom.operators.ingest import Reading
from loanloom.operators.selection import (
    display,
    filter_state,
    has_invalid_policy,
    invalid_policy_records,
    state_loans_by_sql,
)
from loanloom.operators.totals import aggregate_funding
from loanloom.sources import tables
from loanloom.sources.extracts import (
    csv_extract_scan,
    csv_sink,
    parquet_scan,
    parquet_sink_overwrite,
)
from loanloom.sources.scratch import (
    eager_checkpoint,
    passing_folder,
    create_scratch_folder,
    staged,
)
from loanloom.sources.text import (
    number_lines,
    restore_files,
    scan_lines,
    with_split_positions,
)

RECORDS_VIEW = "loan_records"
RENAMED_RECORDS_VIEW = "loan_records_renamed"


class ExtractMismatchError(RuntimeError):
    """Raised when a written extract's counts or totals do not match its source records."""


@dataclass(frozen=True)
class BatchSettings:
    """Paths, filters and parsing options for the batch jobs."""

    input_path: str
    output_path: str
    state: str = DEFAULT_STATE
    policy_code: str = DEFAULT_POLICY_CODE
    reading: Reading = Reading.LEGACY
    # Names of the nine columns in the Parquet extract, in DECLARED_ORDER.
    column_names: str = ", ".join(DECLARED_ORDER)

    def __post_init__(self) -> None:
        if len(parse_names(self.column_names)) != len(DECLARED_ORDER):
            raise ValueError(f"column_names must name {len(DECLARED_ORDER)} columns")

    def folder(self, name: str) -> str:
        return f"{self.output_path}/{name}"

    def renamed(self, field: str) -> str:
        return parse_names(self.column_names)[DECLARED_ORDER.index(field)]


class ParsedExport(NamedTuple):
    """Parsed lines without and with line numbers. Adding the line numbers requires a join."""

    lines: DataFrame
    numbered: DataFrame


def parse_export(spark: SparkSession, settings: BatchSettings) -> ParsedExport:
    """Parse the export into a much smaller staging table and quarantine the rejected lines."""
    lines = with_split_positions(scan_lines(spark, settings.input_path)).drop(
        "arrived_at"
    )
    parsed_df = staged(
        ingest.without_record_text(ingest.parse_lines(lines, reading=settings.reading))
    )
    export = ParsedExport(parsed_df, number_lines(parsed_df))
    parquet_sink_overwrite(
        ingest.rejected(export.numbered), settings.folder("quarantine")
    )
    return export


def csv_extract_job(export: ParsedExport, settings: BatchSettings) -> DataFrame:
    """Audit the policy codes, write the state's records as CSV, and return the one-row funding report.

    Records that fail the audit are still included in all counts and totals.
    """
    loans = ingest.filter_accepted(export.lines).selectExpr(*NAME_ORDER)
    state_loans = state_loans_by_sql(loans, RECORDS_VIEW, settings.state)
    parquet_sink_overwrite(
        invalid_policy_records(ingest.filter_accepted(export.numbered)),
        settings.folder("policy_audit"),
    )
    csv_sink(state_loans, settings.folder("csv_extract"))
    display(loans, "Loan records")
    display(state_loans, f"Extract for {settings.state}")

    flagged_df = export.lines.select(
        F.isnull("reason").alias("is_record"),
        has_invalid_policy().alias("invalid_policy"),
        (F.col("address_state") == settings.state).alias("in_state"),
        equals_ignoring_case("policy_code", settings.policy_code).alias("in_policy"),
        number("funded_amt").alias("amount"),
    )
    return flagged_df.selectExpr(
        "count_if(is_record) AS record_count",
        "count_if(NOT is_record) AS rejected_count",
        "count_if(is_record AND invalid_policy) AS invalid_policy_count",
        "count_if(is_record AND in_state) AS state_count",
        "sum(amount) FILTER (WHERE is_record AND in_state) AS state_total",
        "count_if(is_record AND in_state AND amount IS NULL) AS state_unparsed",
        "sum(amount) FILTER (WHERE is_record AND in_policy) AS policy_total",
        "count_if(is_record AND in_policy AND amount IS NULL) AS policy_unparsed",
    )


def parquet_extract_job(export: ParsedExport, settings: BatchSettings) -> DataFrame:
    """Write the state's records as Parquet with the configured column names, then read them back and compute totals."""
    loans = apply_schema(
        ingest.filter_accepted(export.lines).selectExpr(*DECLARED_ORDER),
        settings.column_names,
    )
    state_loans = state_loans_by_sql(
        loans, RENAMED_RECORDS_VIEW, settings.state, settings.renamed("address_state")
    )
    parquet_sink_overwrite(state_loans, settings.folder("parquet_extract"))

    extract_df = parquet_scan(loans.sparkSession, settings.folder("parquet_extract"))
    return (
        aggregate_funding(extract_df, column=settings.renamed("funded_amt"))
        .selectExpr(
            "record_count AS extract_count",
            "total",
            "string(total) AS total_text",
            "unparsed_count",
        )
        .withColumn("column_names", F.lit(",".join(extract_df.columns)))
    )


# Batch jobs, keyed by the name of the extract they write.
JOBS: dict[str, Callable[[ParsedExport, BatchSettings], DataFrame]] = {
    "csv_extract": csv_extract_job,
    "parquet_extract": parquet_extract_job,
}


def verify_extracts(
    export: ParsedExport, settings: BatchSettings, extracts: Sequence[str]
) -> DataFrame:
    """Reconcile each written extract with the state's source records. Return the metrics, or raise on a mismatch."""
    spark = export.lines.sparkSession
    sources = {
        "records": filter_state(ingest.filter_accepted(export.lines), settings.state)
    }
    if "csv_extract" in extracts:
        sources["csv_extract"] = csv_extract_scan(spark, settings.folder("csv_extract"))
    if "parquet_extract" in extracts:
        sources["parquet_extract"] = parquet_scan(
            spark, settings.folder("parquet_extract")
        ).toDF(*DECLARED_ORDER)

    source_metrics = (
        aggregate_funding(df).select(F.lit(name).alias("measured_on"), "*")
        for name, df in sources.items()
    )
    metrics_df = eager_checkpoint(reduce(DataFrame.union, source_metrics))
    metric_rows = metrics_df.collect()
    if len({row[1:] for row in metric_rows}) > 1:
        raise ExtractMismatchError(
            f"the extracts disagree with the records: {metric_rows}"
        )
    return metrics_df


def run_batch_jobs(
    spark: SparkSession,
    settings: BatchSettings,
    jobs: Sequence[str] = tuple(JOBS),
    verify: bool = True,
) -> dict[str, DataFrame]:
    """Run the selected jobs and return their reports by name. ``verify`` adds a reconciliation under ``agreement``."""
    selected_jobs = {name: JOBS[name] for name in jobs}
    export = parse_export(spark, settings)
    reports = {name: job(export, settings) for name, job in selected_jobs.items()}
    if verify:
        reports["agreement"] = verify_extracts(export, settings, jobs)
    return reports


def _run_on_feed(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[str],
    reading: Reading,
    verify: bool = False,
) -> dict[str, DataFrame]:
    """Restore the exports in ``data_dir`` as text files and run batch jobs on them, writing to a scratch folder."""
    with passing_folder(spark, "export") as temp_dir:
        export_path = restore_files(tables.loan_feed(spark, data_dir), temp_dir)
        settings = BatchSettings(
            export_path, create_scratch_folder(spark, "report"), reading=reading
        )
        return run_batch_jobs(spark, settings, jobs, verify)


def funding_report_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding report for all exports: record counts, and totals for the default state and policy code 1."""
    return _run_on_feed(spark, data_dir, ["csv_extract"], Reading.LEGACY)["csv_extract"]


def parquet_extract_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, funded total and column names of the default state's Parquet extract."""
    return _run_on_feed(spark, data_dir, ["parquet_extract"], Reading.LEGACY)[
        "parquet_extract"
    ]


def batch_flows_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both batch jobs in CSV mode and return the reconciliation metrics for their extracts."""
    return _run_on_feed(spark, data_dir, list(JOBS), Reading.CSV, verify=True)[
        "agreement"
    ]
