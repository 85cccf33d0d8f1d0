"""Materialized funded totals by issue month and state, refreshed incrementally as drops add new loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.book.versions import with_arrival_metadata
from loanloom.functions.values import AMOUNT, TOTAL
from loanloom.layout import ARRIVAL_ORDER
from loanloom.operators.increments import split_by_arrival
from loanloom.operators.ingest import typed_records
from loanloom.operators.merging import sum_by_key
from loanloom.operators.selection import filter_known_states
from loanloom.operators.skew import semi_join_increment
from loanloom.sources import tables
from loanloom.sources.extracts import replace_partitions
from loanloom.sources.scratch import eager_checkpoint, create_scratch_folder
from loanloom.sources.segments import MergeOnReadTable, SegmentedTable

_KEYS = ("issue_month", "state_code")
_LOANS_SCHEMA = f"loan_id string, issue_month date, state_code string, funded_amt {AMOUNT}, arrived_at timestamp"
_TOTALS_SCHEMA = f"issue_month date, state_code string, loan_count bigint, funded_total {TOTAL}, added_count bigint"


class MonthlyTotals:
    """Maintains monthly totals that count each loan once, using its first valid record.

        folder/
          counted/     new loans added by each increment
          subtotals/   their partial aggregates by month and state
          totals/      the output table, partitioned by issue month

    Each step reads the persisted output of the previous one, so a refresh can be retried at any point.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_codes: DataFrame
    ) -> None:
        self.spark = spark
        self.state_codes = state_codes
        self.counted = SegmentedTable(spark, f"{folder}/counted", _LOANS_SCHEMA)
        self.subtotals = MergeOnReadTable(
            spark, f"{folder}/subtotals", _TOTALS_SCHEMA, sum_by_key(_KEYS)
        )
        self.totals_path = f"{folder}/totals"

    def refresh(self, name: str, lines: DataFrame) -> None:
        """Add an increment's new loans to the totals, overwriting only the affected month partitions.

        Apply the exports first, then the drops in arrival order.
        """
        if not self.counted.has(name):
            self.counted.add(name, self._uncounted(self._first_records(lines)))
        deltas = self.counted.scan(self.counted.data_files(name)).selectExpr(
            "issue_month",
            "state_code",
            "1L AS loan_count",
            "funded_amt AS funded_total",
            "bigint(arrived_at IS NOT NULL) AS added_count",
        )
        self.subtotals.upsert(name, deltas)
        affected_totals = self.subtotals.read().join(
            deltas.select("issue_month").distinct(), "issue_month", "left_semi"
        )
        replace_partitions(affected_totals, self.totals_path, "issue_month")

    def read(self) -> DataFrame:
        """Read the stored totals; ``added_count`` is the number of loans first seen in a drop."""
        return (
            self.spark.read.schema(_TOTALS_SCHEMA)
            .parquet(self.totals_path)
            .select(self.subtotals.schema.names)
        )

    def _first_records(self, lines: DataFrame) -> DataFrame:
        records = typed_records(
            with_arrival_metadata(lines),
            "loan_id",
            "issue_month",
            "address_state",
            "funded_amt",
        )
        valid_records = records.where(
            "loan_id != '' AND issue_month IS NOT NULL AND funded_amt IS NOT NULL"
        )
        first_record = F.min(
            F.struct(*ARRIVAL_ORDER, "issue_month", "state_code", "funded_amt")
        ).alias("first")
        loans = (
            filter_known_states(valid_records, self.state_codes)
            .groupBy("loan_id")
            .agg(first_record)
        )
        return loans.selectExpr("loan_id", "first.*")

    def _uncounted(self, loans: DataFrame) -> DataFrame:
        if not self.counted.data_files():
            return loans
        checkpointed = eager_checkpoint(loans)
        return checkpointed.join(
            semi_join_increment(self.counted.read(), checkpointed, "loan_id"),
            "loan_id",
            "left_anti",
        )


def monthly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, apply the drops incrementally, and return the stored monthly totals."""
    totals = MonthlyTotals(
        spark,
        create_scratch_folder(spark, "monthly-totals"),
        tables.state_codes(spark, data_dir),
    )
    totals.refresh("exports", tables.loan_feed(spark, data_dir))
    for index, increment in enumerate(
        split_by_arrival(tables.loan_drops(spark, data_dir))
    ):
        totals.refresh(f"drops-{index}", increment)
    return totals.read()
