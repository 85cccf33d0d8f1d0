"""Ingest, archive and report on loan exports."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanloom.book.current import CurrentLoans
from loanloom.book.monthly_totals import MonthlyTotals
from loanloom.catalog import REPORTS, REPORTS_BY_CATEGORY
from loanloom.functions.text import quoted
from loanloom.layout import DEFAULT_POLICY_CODE, DEFAULT_STATE
from loanloom.models import charge_off
from loanloom.operators.ingest import Reading, loan_records
from loanloom.operators.selection import PREVIEW_ROWS
from loanloom.plans import (
    archive_jobs,
    feed_load,
    file_load,
    funding_report,
    listings,
    raw_scan,
    state_extracts,
)
from loanloom.plans.release import publish_release
from loanloom.quality.validation import validate_records
from loanloom.session import build_session
from loanloom.sources import tables
from loanloom.sources.archive import TARGET_FILE_BYTES, Archive, compact_files
from loanloom.sources.segments import SegmentedTable
from loanloom.sources.text import (
    drop_lines,
    export_lines,
    many_files_per_task,
    text_scan,
)
from loanloom.streaming import (
    archiving,
    dedup,
    landing,
    pickup,
    routing,
    status,
    totals,
)
from loanloom.streaming.job import TRIGGER_SECONDS, StreamJob

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "input": {"help": "text file, folder or pattern to read"},
    "output": {"help": "folder to write; what the job wrote there before is replaced"},
    "data": {"help": "data folder with the tables"},
    "archive": {"help": "folder of the archive"},
    "table": {
        "help": "folder of a table that a stream appends to, such as its quarantine or report"
    },
    "watched": {"help": "folder in which text files arrive"},
    "landing": {"help": "folder of a landing table, as watch-land writes it"},
    "folder": {"help": "folder in which the job keeps its tables and its progress"},
    "model": {"help": "folder of the saved model"},
    "report": {
        "choices": REPORTS,
        "metavar": "name",
        "help": "one of the reports listed below",
    },
    "--name": {
        "required": True,
        "help": "name of this increment; giving one again changes nothing",
    },
    "--quarter": {
        "required": True,
        "help": "quarter that the export is for, like 2023Q4",
    },
    "--state": {
        "default": DEFAULT_STATE,
        "help": "state to single out (default: %(default)s)",
    },
    "--policy-code": {
        "default": DEFAULT_POLICY_CODE,
        "help": "policy code to total (default: %(default)s)",
    },
    "--reading": {
        "choices": [*map(str, Reading)],
        "default": Reading.LEGACY,
        "help": "default: %(default)s",
    },
    "--job": {
        "action": "append",
        "choices": funding_report.JOBS,
        "help": "run only this job; may be repeated",
    },
    "--column-names": {
        "default": funding_report.BatchSettings.column_names,
        "help": "nine comma-separated names",
    },
    "--width": {
        "type": int,
        "help": "number of columns (default: as many as the first line has)",
    },
    "--names": {"required": True, "help": "comma-separated column names"},
    "--positions": {
        "required": True,
        "type": int,
        "nargs": "+",
        "help": "field positions, counted from 0",
    },
    "--statement": {
        "default": listings.STATE_STATEMENT,
        "help": "SQL on the view loans (default: %(default)s)",
    },
    "--strict": {"action": "store_true", "help": "fail the whole job at a short line"},
    "--exports": {
        "action": "store_true",
        "help": "the files are quarterly exports, which any drop overrules",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size to aim for (default: %(default)s)",
    },
    "--k": {
        "type": int,
        "default": 10,
        "help": "rows that must share each profile (default: %(default)s)",
    },
    "--band-width": {
        "type": int,
        "default": 10_000,
        "help": "width of an income band (default: %(default)s)",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "ignore files that arrived before this time",
    },
    "--every": {
        "type": float,
        "default": TRIGGER_SECONDS,
        "help": "seconds between batches (default: %(default)s)",
    },
    "--once": {
        "action": "store_true",
        "help": "process the files that are there and stop",
    },
}
_STREAM_OPTIONS = ("--since", "--every", "--once")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand. Its docstring is the help text, and its result is shown or saved."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("scan", "input", "--width")
def _scan(spark: SparkSession, args: Namespace) -> None:
    """Show an export as plain, untyped CSV."""
    raw_scan.inspect_export(spark, args.input, args.width)


@_command(
    "batch",
    "input",
    "output",
    "--job",
    "--state",
    "--policy-code",
    "--reading",
    "--column-names",
)
def _batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on an export, write one state's loans as CSV and Parquet, and verify both extracts."""
    settings = funding_report.BatchSettings(
        args.input,
        args.output,
        args.state,
        args.policy_code,
        args.reading,
        args.column_names,
    )
    reports = funding_report.run_batch_jobs(
        spark, settings, args.job or tuple(funding_report.JOBS)
    )
    reconciliation = reports.pop("agreement")
    for report in reports.values():
        report.show(truncate=False, vertical=True)
    return reconciliation


@_command("sql", "input", "--statement", "--state", "--reading")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the records of an export with SQL."""
    return listings.query_loans(
        text_scan(spark, args.input), args.statement, args.state, args.reading
    )


@_command("fields", "input", "--names", "--positions")
def _fields(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract fields from an export's records by position."""
    return listings.select_fields(
        text_scan(spark, args.input), args.names, args.positions
    )


@_command("load-files", "input", "output", "--reading", "--strict")
def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load records, rejecting any file that contains a line with too few fields."""
    return file_load.load_whole_files(
        export_lines(spark, args.input), args.output, args.reading, args.strict
    )


@_command("load-export", "input", "data", "--quarter")
def _load_export(spark: SparkSession, args: Namespace) -> None:
    """Add a quarter's export files to the loan_feed table of a data folder."""
    feed_load.load_export(spark, args.input, args.data, args.quarter)


@_command("state-extracts", "input", "data", "output")
def _state_extracts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one Parquet extract per known state."""
    loans = loan_records(text_scan(spark, args.input))
    return state_extracts.write_state_extracts(
        loans, tables.state_codes(spark, args.data), args.output
    )


@_command("validate", "input", "data", "output")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split records into valid and invalid using the field dictionary and the state codes."""
    dictionary = tables.field_dictionary(spark, args.data)
    states = tables.state_codes(spark, args.data)
    return validate_records(
        export_lines(spark, args.input), dictionary, states, args.output
    )


@_command("archive-extract", "archive", "output", "--state")
def _archive_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract one state's loans from the archive as CSV."""
    return archive_jobs.extract_state(
        Archive.existing(spark, args.archive).read(), args.output, args.state
    )


@_command("archive-typed", "archive", "output")
def _archive_typed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the archive as a table with numeric amounts, rates and terms."""
    return archive_jobs.write_typed_table(
        Archive.existing(spark, args.archive).read(), args.output
    )


@_command(
    "archive-backfill",
    "input",
    "archive",
    "--name",
    "--reading",
    "--state",
    "--policy-code",
)
def _archive_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append an export to the archive."""
    archive = Archive(spark, args.archive)
    lines = text_scan(spark, args.input)
    return archive_jobs.backfill(
        archive, lines, args.name, args.reading, args.state, args.policy_code
    )


@_command("archive-compact", "archive", "--target-bytes")
def _archive_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive into fewer, larger files and list the superseded paths."""
    archive = Archive.existing(spark, args.archive)
    archive.compact(args.target_bytes)
    for path in archive.superseded():
        print(path)


@_command("compact", "table", "--target-bytes")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a streaming output table other than the archive and list the superseded paths."""
    table = SegmentedTable.at(spark, args.table)
    compact_files(table, args.target_bytes)
    for path in table.superseded():
        print(path)


@_command("archive-release", "archive", "data", "output", "--k", "--band-width")
def _archive_release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the archived loans with k-anonymity: at least k rows share each borrower profile."""
    loans = Archive.existing(spark, args.archive).read()
    states = tables.state_codes(spark, args.data)
    return publish_release(loans, states, args.output, args.k, args.band_width).rows


def _read_increment(spark: SparkSession, args: Namespace) -> DataFrame:
    return (export_lines if args.exports else drop_lines)(spark, args.input)


@_command("merge-loans", "input", "folder", "--name", "--exports")
def _merge_loans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert records from the input files into the current loans table."""
    current_loans = CurrentLoans(spark, args.folder)
    current_loans.merge(args.name, _read_increment(spark, args))
    return current_loans.read()


@_command("refresh-totals", "input", "data", "folder", "--name", "--exports")
def _refresh_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add new loans from the input files to the stored monthly totals."""
    monthly_totals = MonthlyTotals(
        spark, args.folder, tables.state_codes(spark, args.data)
    )
    monthly_totals.refresh(args.name, _read_increment(spark, args))
    return monthly_totals.read()


@_command("train", "data", "model")
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the charge-off model on a data folder and save it."""
    return charge_off.train_and_score(tables.loan_feed(spark, args.data), args.model)


@_command("score", "input", "model")
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score new files with a saved charge-off model."""
    return charge_off.score_with_saved_model(
        export_lines(spark, args.input), args.model
    )


def _run_stream(job: StreamJob, args: Namespace) -> DataFrame:
    """Run a streaming job on the watched folder or landing table until it is stopped or has caught up."""
    trigger_seconds = None if args.once else args.every
    if "landing" in args:
        job.start(
            landing.LandingTable(job.spark, args.landing).stream(),
            trigger_seconds,
            args.since,
        ).awaitTermination()
    else:
        with many_files_per_task(job.spark):
            job.watch(args.watched, trigger_seconds, args.since).awaitTermination()
    return job.result()


@_command(
    "watch", "watched", "archive", "folder", "--state", "--reading", *_STREAM_OPTIONS
)
def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive records from incoming files, with per-batch and archive-wide metrics."""
    job = archiving.ArchiveRecords(
        Archive(spark, args.archive), args.folder, args.state, args.reading
    )
    return _run_stream(job, args)


@_command(
    "watch-ledger",
    "watched",
    "archive",
    "folder",
    "--state",
    "--reading",
    *_STREAM_OPTIONS,
)
def _watch_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive records from incoming files, with per-file metrics in ingestion order."""
    job = pickup.AccountForFiles(
        Archive(spark, args.archive), args.folder, args.state, args.reading
    )
    return _run_stream(job, args)


@_command("watch-files", "watched", "folder", "--state", "--reading", *_STREAM_OPTIONS)
def _watch_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the count and state total of each new file."""
    return _run_stream(
        totals.FileTotals(spark, args.folder, args.state, args.reading), args
    )


@_command("watch-states", "watched", "folder", *_STREAM_OPTIONS)
def _watch_states(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain running totals for every state."""
    return _run_stream(totals.StateTotals(spark, args.folder), args)


@_command("watch-territories", "watched", "data", "folder", *_STREAM_OPTIONS)
def _watch_territories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain totals per sales territory over sliding 24-hour windows."""
    return _run_stream(
        totals.TerritoryWindows(
            spark, args.folder, tables.state_codes(spark, args.data)
        ),
        args,
    )


@_command(
    "watch-quality", "watched", "archive", "folder", "--reading", *_STREAM_OPTIONS
)
def _watch_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Route lines to archive, audit or quarantine, and count the outcomes per day."""
    return _run_stream(
        routing.RouteLines(
            spark, args.folder, Archive(spark, args.archive), args.reading
        ),
        args,
    )


@_command("watch-late", "watched", "folder", *_STREAM_OPTIONS)
def _watch_late(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate records by event date, tracking late-arriving records separately."""
    return _run_stream(routing.LateRecords(spark, args.folder), args)


@_command("watch-land", "watched", "folder", *_STREAM_OPTIONS)
def _watch_land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write incoming lines with line numbers to a landing table, which can serve as loan_drops."""
    return _run_stream(landing.LandFiles(spark, args.folder), args)


@_command("follow-reports", "landing", "folder", *_STREAM_OPTIONS)
def _follow_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate reports by loan and date."""
    return _run_stream(dedup.FirstReports(spark, args.folder), args)


@_command("follow-status", "landing", "folder", *_STREAM_OPTIONS)
def _follow_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Emit an event for each loan status change."""
    return _run_stream(status.StatusChanges(spark, args.folder), args)


@_command("report", "report", "data")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on the tables of a data folder."""
    return REPORTS[args.report](spark, args.data)


def _format_report_list() -> str:
    return "\n\n".join(
        "\n".join(
            [
                f"{category}:",
                *(
                    f"  {report.__name__:28}{inspect.getdoc(report)}"
                    for report in reports
                ),
            ]
        )
        for category, reports in REPORTS_BY_CATEGORY.items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or this machine)"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_report_list() if handler is _report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _save_or_show(result: DataFrame | None, path: str | None) -> None:
    """Save the result as Parquet if a path is given; otherwise show a sorted preview."""
    if result is not None and path:
        result.write.parquet(path)
    elif result is not None:
        result.orderBy(*map(quoted, result.columns)).show(PREVIEW_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    try:
        _save_or_show(args.run(build_session(args.master), args), args.save)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"loanloom: {error}") from error
