"""Emit a change event as soon as an incoming record changes a loan's status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.book.versions import (
    VERSION_SCHEMA,
    keep_latest_versions,
    parse_status_reports,
    version_sql,
)
from loanloom.layout import ORIGIN_COLUMNS
from loanloom.operators.running import line_block, with_maximum_before
from loanloom.operators.skew import semi_join_increment
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint, create_scratch_folder
from loanloom.sources.segments import BucketedTable, SegmentedTable
from loanloom.streaming.job import StreamJob
from loanloom.streaming.landing import replay
from loanloom.streaming.sources import numbered

_EVENT_SCHEMA = "file_name string, line_no bigint, loan_id string, as_of_date date, old_status string, new_status string"


def status_changes(reports: DataFrame, stored_statuses: DataFrame) -> DataFrame:
    """Return the status changes produced by applying new reports to the stored statuses in arrival order.

    A report is stale if an earlier one has a later as-of date. The last non-stale report is therefore the
    highest version so far, so a running maximum replaces a loop over each loan's reports.
    """
    affected_statuses = semi_join_increment(stored_statuses, reports, "loan_id")
    history = affected_statuses.selectExpr("*", "false AS is_new").unionByName(
        reports.selectExpr("*", "true AS is_new")
    )
    with_previous_status = with_maximum_before(
        history.withColumn("standing", F.expr(version_sql("loan_status"))),
        "standing",
        by=["loan_id"],
        blocks=["is_new", "arrived_at", "file_name", line_block()],
        order="line_no",
    )
    changes = with_previous_status.where(
        "is_new AND as_of_date >= standing_before.as_of_date AND loan_status != standing_before.loan_status"
    )
    return changes.selectExpr(
        *ORIGIN_COLUMNS,
        "loan_id",
        "as_of_date",
        "standing_before.loan_status AS old_status",
        "loan_status AS new_status",
    )


class StatusChanges(StreamJob):
    """Appends each batch's status changes to ``events`` and tracks the latest status of every loan.

    Statuses are stored in the ``standings`` table rather than in a stateful function, which would have to
    process all of a loan's reports in one Python call, however many the batch contains. Each batch scans only
    the table files that may contain one of its loans.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = SegmentedTable(spark, f"{folder}/events", _EVENT_SCHEMA)
        self.standings = BucketedTable(
            spark,
            f"{folder}/standings",
            f"{VERSION_SCHEMA}, loan_status string",
            keep_latest_versions,
            "loan_id",
        )

    def write_batch(self, batch: DataFrame, name: str) -> None:
        reports = eager_checkpoint(parse_status_reports(numbered(batch)))
        stored_statuses = self.standings.scan_for(reports)
        # Write events before the upsert, so a retry that still has to write them sees the previous statuses.
        self.events.add(name, status_changes(reports, stored_statuses))
        self.standings.upsert(name, reports)

    def result(self) -> DataFrame:
        return self.events.read()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all of ``loan_drops`` in arrival order and return the status change events."""
    return replay(
        StatusChanges(spark, create_scratch_folder(spark, "status-changes")),
        tables.loan_drops(spark, data_dir),
    )
