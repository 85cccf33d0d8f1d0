"""Current loans table: one row per loan, updated incrementally as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.book.versions import (
    VERSION_SCHEMA,
    keep_latest_versions,
    with_arrival_metadata,
)
from loanloom.functions.values import AMOUNT
from loanloom.operators import ingest
from loanloom.operators.columns import cast_columns
from loanloom.operators.increments import split_by_arrival
from loanloom.sources import tables
from loanloom.sources.scratch import cached, create_scratch_folder
from loanloom.sources.segments import MergeOnReadTable, SegmentedTable

_FIELDS = {
    "loan_status": "string",
    "address_state": "string",
    "funded_amt": AMOUNT,
    "open_principal": AMOUNT,
}
_SCHEMA = ", ".join(
    [VERSION_SCHEMA, *(f"{name} {data_type}" for name, data_type in _FIELDS.items())]
)


class CurrentLoans:
    """Stores the latest version of each loan under a folder.

    Precedence follows version order, not merge order, so a stale record never overwrites a newer one
    and increments can be batched and applied in any order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.loans = MergeOnReadTable(
            spark, f"{folder}/loans", _SCHEMA, keep_latest_versions
        )
        self.quarantine = SegmentedTable(
            spark, f"{folder}/quarantine", tables.QUARANTINE_SCHEMA
        )

    def merge(self, name: str, lines: DataFrame) -> None:
        """Upsert an increment's loans and quarantine records without a loan ID or a valid date.

        Idempotent: an interrupted or completed merge can be rerun under the same name.
        """
        reason_sql = "CASE WHEN loan_id = '' THEN 'no_loan_id' WHEN as_of_date IS NULL THEN 'no_valid_date' END"
        records = cast_columns(
            ingest.text_records(
                with_arrival_metadata(lines), "loan_id", "as_of_date", *_FIELDS
            )
        )
        with cached(
            ingest.without_record_text(records.withColumn("reason", F.expr(reason_sql)))
        ) as parsed:
            self.quarantine.add(name, ingest.rejected(parsed))
            self.loans.upsert(name, ingest.filter_accepted(parsed))

    def read(self) -> DataFrame:
        """Return the latest version of each loan, with its source file name."""
        return self.loans.read().selectExpr(
            "loan_id", "as_of_date", *_FIELDS, "file_name"
        )


def current_loans_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, upsert the drops incrementally, and return the current loans table."""
    current_loans = CurrentLoans(spark, create_scratch_folder(spark, "current-loans"))
    current_loans.merge("exports", tables.loan_feed(spark, data_dir))
    for index, increment in enumerate(
        split_by_arrival(tables.loan_drops(spark, data_dir))
    ):
        current_loans.merge(f"drops-{index}", increment)
    current_loans.loans.compact()
    return current_loans.read()
