"""Streaming deduplication: emit one report per loan and day, even when records or whole files are redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.book.versions import parse_versions
from loanloom.functions.values import AMOUNT
from loanloom.layout import ARRIVAL_ORDER
from loanloom.sources import tables
from loanloom.sources.scratch import create_scratch_folder
from loanloom.sources.segments import SegmentedTable
from loanloom.streaming.job import StreamJob
from loanloom.streaming.landing import replay

_SCHEMA = (
    "loan_id string, as_of_date date, file_name string, line_no bigint, arrived_at timestamp, "
    f"loan_status string, funded_amt {AMOUNT}"
)


class FirstReports(StreamJob):
    """Streams from a landing table and appends the first record per loan and day to ``reports``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, so this uses an aggregation, which also
    reduces duplicates before the shuffle. Duplicates can arrive arbitrarily late, so keys are never evicted
    from state; run the job with the RocksDB state store, as the library's own session does.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.reports = SegmentedTable(spark, f"{folder}/reports", _SCHEMA)

    def transform(self, lines: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
        timestamped_df = parse_versions(lines, "loan_status", "funded_amt").withColumn(
            "batch_time", F.current_timestamp()
        )
        deduplicated_df = timestamped_df.groupBy("loan_id", "as_of_date").agg(
            F.min(F.struct(*ARRIVAL_ORDER, "loan_status", "funded_amt")).alias("first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        return deduplicated_df.where("is_new").selectExpr(
            "loan_id", "as_of_date", "first.*"
        )

    def write_batch(self, batch: DataFrame, name: str) -> None:
        if self.reports.has(name):
            self.advance_state(batch)
        self.reports.add(name, batch)

    def result(self) -> DataFrame:
        return self.reports.read()


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all file drops in arrival order and return the deduplicated reports."""
    return replay(
        FirstReports(spark, create_scratch_folder(spark, "first-reports")),
        tables.loan_drops(spark, data_dir),
    )
