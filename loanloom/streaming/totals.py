"""Running totals of incoming records: per state, interval and file, and per territory over a sliding window.

The results are independent of line order and batch boundaries, and late records are never discarded.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.text import equals_ignoring_case
from loanloom.functions.values import AMOUNT, TOTAL, interval_start, number
from loanloom.layout import DEFAULT_STATE, standard_layout
from loanloom.operators.ingest import Reading, records, typed_records
from loanloom.operators.merging import sum_by_key, max_by_key
from loanloom.sources import tables
from loanloom.sources.scratch import create_scratch_folder
from loanloom.sources.segments import MergeOnReadTable
from loanloom.streaming.job import TRIGGER_SECONDS, StreamJob
from loanloom.streaming.ledger import totals_aggregates
from loanloom.streaming.sources import stream_drops

BACKLOG_ENDS_AT = datetime(2024, 2, 1, tzinfo=UTC)


class _StoredAggregate(StreamJob):
    """A streaming aggregation whose updated rows are upserted into ``totals`` after every batch."""

    output_mode = "update"
    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        # Counts only increase, so the row with the highest record count is the latest for its key.
        keep_latest = max_by_key(self.keys, ["record_count"])
        self.totals = MergeOnReadTable(
            spark, f"{folder}/totals", self.schema, keep_latest
        )

    def write_batch(self, batch: DataFrame, name: str) -> None:
        if self.totals.has(name):
            self.advance_state(batch)
        self.totals.upsert(name, batch)

    def result(self) -> DataFrame:
        return self.totals.read()


class StateTotals(_StoredAggregate):
    """Aggregates record count, funded total and latest arrival time per uppercased state, including unknown states."""

    keys = ("address_state",)
    schema = (
        f"address_state string, record_count bigint, funded_total {TOTAL}, unparsed_count bigint, "
        "last_arrived_at timestamp"
    )

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            typed_records(lines, "address_state", "funded_amt")
            .groupBy(F.expr("upper(address_state) AS address_state"))
            .agg(
                F.expr("count(*) AS record_count"),
                F.expr("sum(funded_amt) AS funded_total"),
                F.expr("count_if(funded_amt IS NULL) AS unparsed_count"),
                F.expr("max(arrived_at) AS last_arrived_at"),
            )
        )


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``loan_drops`` and return the totals per state."""
    return (
        StateTotals(spark, create_scratch_folder(spark, "state-totals"))
        .catch_up(stream_drops(spark, data_dir))
        .result()
    )


class TerritoryWindows(_StoredAggregate):
    """Aggregates record count, funded total and maximum amount per sales territory over a sliding window.

    Windows span 24 hours and slide every 6. There is no watermark, so late files still update their windows. The
    streaming state grows by only four rows per territory per day.
    """

    keys = ("window_start", "territory")
    schema = f"window_start timestamp, territory string, record_count bigint, funded_total {TOTAL}, largest_amount {AMOUNT}"

    def __init__(
        self, spark: SparkSession, folder: str, state_codes: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.state_codes = state_codes

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            typed_records(lines, "address_state", "funded_amt")
            .join(self.state_codes, F.expr("upper(address_state) = state_code"), "left")
            .fillna(tables.UNASSIGNED, "territory")
            .groupBy(F.window("arrived_at", "24 hours", "6 hours"), "territory")
            .agg(
                F.expr("count(*) AS record_count"),
                F.expr("sum(funded_amt) AS funded_total"),
                F.expr("max(funded_amt) AS largest_amount"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )


def stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``loan_drops`` and return the windowed totals per territory, including incomplete windows."""
    job = TerritoryWindows(
        spark,
        create_scratch_folder(spark, "windows"),
        tables.state_codes(spark, data_dir),
    )
    return job.catch_up(stream_drops(spark, data_dir)).result()


class IntervalTotals(StreamJob):
    """Aggregates record totals per 10-second arrival interval. Parses only two fields and needs no archive."""

    schema = f"batch_start timestamp, records bigint, amounts bigint, total {TOTAL}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state: str = DEFAULT_STATE,
        reading: Reading = Reading.LEGACY,
    ) -> None:
        super().__init__(spark, folder)
        self.state = state
        self.reading = reading
        self.tallies = MergeOnReadTable(
            spark, f"{folder}/tallies", self.schema, sum_by_key(["batch_start"])
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        loans = records(
            lines, standard_layout(["address_state", "funded_amt"]), self.reading
        )
        batch_start = interval_start("arrived_at", TRIGGER_SECONDS)
        return loans.select(
            batch_start.alias("batch_start"), "address_state", "funded_amt"
        )

    def write_batch(self, batch: DataFrame, name: str) -> None:
        self.tallies.upsert(
            name, batch.groupBy("batch_start").agg(*totals_aggregates(self.state))
        )

    def result(self) -> DataFrame:
        return self.tallies.read()


class FileTotals(StreamJob):
    """Aggregates the record count and one state's totals per file, summing across batches if a file is split."""

    schema = f"file_name string, record_count bigint, state_count bigint, state_total {TOTAL}, unparsed_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state: str = DEFAULT_STATE,
        reading: Reading = Reading.LEGACY,
    ) -> None:
        super().__init__(spark, folder)
        self.state = state
        self.reading = reading
        self.totals = MergeOnReadTable(
            spark, f"{folder}/totals", self.schema, sum_by_key(["file_name"])
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        in_state = equals_ignoring_case("address_state", self.state)
        return (
            records(
                lines, standard_layout(["address_state", "funded_amt"]), self.reading
            )
            .withColumns(
                {"in_state": in_state, "amount": F.when(in_state, number("funded_amt"))}
            )
            .selectExpr(
                "file_name",
                "1L AS record_count",
                "bigint(in_state) AS state_count",
                "amount AS state_total",
                "bigint(in_state AND amount IS NULL) AS unparsed_count",
            )
        )

    def write_batch(self, batch: DataFrame, name: str) -> None:
        self.totals.upsert(name, batch)

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_new_file_totals(
    spark: SparkSession, data_dir: str, since: datetime | None = BACKLOG_ENDS_AT
) -> DataFrame:
    """Return the totals for each input file that arrived at or after ``since`` (default: 1 February 2024)."""
    job = FileTotals(spark, create_scratch_folder(spark, "file-totals"))
    return job.catch_up(stream_drops(spark, data_dir), since).result()
