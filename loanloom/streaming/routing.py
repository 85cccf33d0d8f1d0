"""Streaming jobs that route invalid lines and late records to separate tables and count them.

Each batch writes its own partial counts to a table. The jobs are stateless and never discard a record for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import AMOUNT, TOTAL, utc_day
from loanloom.layout import DECLARED_ORDER
from loanloom.operators import ingest
from loanloom.operators.ingest import Reading
from loanloom.operators.merging import sum_by_key
from loanloom.operators.selection import has_invalid_policy, invalid_policy_records
from loanloom.sources import tables
from loanloom.sources.archive import Archive
from loanloom.sources.scratch import cached, create_scratch_folder
from loanloom.sources.segments import MergeOnReadTable, SegmentedTable
from loanloom.streaming.job import StreamJob
from loanloom.streaming.sources import numbered, stream_drops

# A record is late if it arrives more than this many days after its as-of date.
ON_TIME_DAYS = 3

_ARRIVAL_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp"


class RouteLines(StreamJob):
    """Routes each line by its validation outcome and counts the outcomes per arrival date.

    folder/
      archive/      all accepted records, unless another archive is given
      audit/        a copy of the records with an invalid policy code
      quarantine/   rejected lines, with their source and rejection reason
      outcomes/     line counts per arrival date and outcome
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: Archive | None = None,
        reading: Reading = Reading.LEGACY,
    ) -> None:
        super().__init__(spark, folder)
        self.reading = reading
        self.archive = archive or Archive(spark, f"{folder}/archive")
        audit_schema = ", ".join(
            [_ARRIVAL_SCHEMA, *(f"{name} string" for name in DECLARED_ORDER)]
        )
        self.audit = SegmentedTable(spark, f"{folder}/audit", audit_schema)
        self.quarantine = SegmentedTable(
            spark, f"{folder}/quarantine", tables.QUARANTINE_SCHEMA
        )
        self.outcomes = MergeOnReadTable(
            spark,
            f"{folder}/outcomes",
            "arrival_date date, outcome string, line_count bigint",
            sum_by_key(["arrival_date", "outcome"]),
        )

    def write_batch(self, batch: DataFrame, name: str) -> None:
        lines = ingest.parse_lines(numbered(batch), reading=self.reading)
        outcome = F.coalesce(
            "reason", F.when(has_invalid_policy(), "invalid_policy").otherwise("valid")
        )
        outcome_cols = (
            utc_day("arrived_at").alias("arrival_date"),
            outcome.alias("outcome"),
            F.expr("1L AS line_count"),
        )
        with cached(ingest.without_record_text(lines)) as parsed:
            self.archive.add(name, ingest.filter_accepted(parsed))
            self.audit.add(name, invalid_policy_records(ingest.filter_accepted(parsed)))
            self.quarantine.add(name, ingest.rejected(parsed))
            self.outcomes.upsert(name, parsed.select(*outcome_cols))

    def result(self) -> DataFrame:
        """Return the line count per UTC day and outcome, with its share of the daily total."""
        share_expr = (
            "line_count / sum(line_count) OVER (PARTITION BY arrival_date) AS day_share"
        )
        return self.outcomes.read().selectExpr("*", share_expr)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all lines in ``loan_drops`` and return daily data quality metrics."""
    return (
        RouteLines(spark, create_scratch_folder(spark, "routing"))
        .catch_up(stream_drops(spark, data_dir))
        .result()
    )


class LateRecords(StreamJob):
    """Aggregates records by as-of date, tracking late ones separately so that published daily totals can be restated.

    folder/
      late/   the late records
      days/   on-time and late counts and totals, and the maximum delay
    """

    def __init__(
        self, spark: SparkSession, folder: str, on_time_days: int = ON_TIME_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self.on_time_days = on_time_days
        self.late = SegmentedTable(
            spark,
            f"{folder}/late",
            f"{_ARRIVAL_SCHEMA}, loan_id string, as_of_date date, delay_days int, funded_amt {AMOUNT}",
        )
        self.days = MergeOnReadTable(
            spark,
            f"{folder}/days",
            f"as_of_date date, on_time_count bigint, on_time_total {TOTAL}, late_count bigint, late_total {TOTAL}, "
            "max_delay_days int",
            sum_by_key(["as_of_date"], maxima=["max_delay_days"]),
        )

    def write_batch(self, batch: DataFrame, name: str) -> None:
        records_with_delay = (
            ingest.typed_records(numbered(batch), "loan_id", "as_of_date", "funded_amt")
            .where("as_of_date IS NOT NULL")
            .withColumn("delay_days", F.datediff(utc_day("arrived_at"), "as_of_date"))
            .withColumn("is_late", F.col("delay_days") > self.on_time_days)
        )
        with cached(records_with_delay) as records:
            self.late.add(name, records.where("is_late"))
            metrics = records.selectExpr(
                "as_of_date",
                "bigint(NOT is_late) AS on_time_count",
                "if(is_late, 0, coalesce(funded_amt, 0)) AS on_time_total",
                "bigint(is_late) AS late_count",
                "if(is_late, coalesce(funded_amt, 0), 0) AS late_total",
                "delay_days AS max_delay_days",
            )
            self.days.upsert(name, metrics)

    def result(self) -> DataFrame:
        return self.days.read()


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``loan_drops`` and return the on-time and late totals per as-of date."""
    return (
        LateRecords(spark, create_scratch_folder(spark, "late-records"))
        .catch_up(stream_drops(spark, data_dir))
        .result()
    )
