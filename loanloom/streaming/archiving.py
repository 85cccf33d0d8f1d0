"""The main streaming job: archive every incoming record and report on the archive's growth."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import TOTAL, interval_start, total, utc_day
from loanloom.layout import DEFAULT_STATE
from loanloom.operators import ingest
from loanloom.operators.ingest import Reading
from loanloom.sources import tables
from loanloom.sources.archive import Archive
from loanloom.sources.scratch import cached, create_scratch_folder
from loanloom.sources.segments import SegmentedTable
from loanloom.streaming.job import TRIGGER_SECONDS, StreamJob, batch_number
from loanloom.streaming.landing import replay
from loanloom.streaming.ledger import Ledger, Tally, totals_aggregates
from loanloom.streaming.sources import numbered

log = logging.getLogger(__name__)

_REPORT_SCHEMA = f"batch_start timestamp, batch_count bigint, batch_total {TOTAL}, cumulative_count bigint, cumulative_total {TOTAL}"
_OPENING_TOTALS_SCHEMA = pa.schema(
    {
        "day": pa.date32(),
        "opening_records": pa.int64(),
        "opening_amounts": pa.int64(),
        "opening_total": pa.decimal128(28, 2),
    }
)


def compute_daily_totals(
    records: DataFrame, state: str
) -> tuple[dict[date, Tally], int | None]:
    """Return the totals per arrival day and the latest arrival time in epoch microseconds.

    Only a backlog spans more than one or two days.
    """
    latest_arrival = F.max(F.unix_micros("arrived_at")).alias("latest")
    daily_rows = (
        records.groupBy(utc_day("arrived_at").alias("day"))
        .agg(latest_arrival, *totals_aggregates(state))
        .collect()
    )
    return {row.day: Tally(*row[2:]) for row in daily_rows}, max(
        (row.latest for row in daily_rows), default=None
    )


def build_interval_report(
    records: DataFrame, state: str, opening_totals: Mapping[date, Tally]
) -> DataFrame:
    """Compute metrics for each 10-second interval in which records arrived.

    Cumulative metrics start from the archive's opening totals for each day, and are null if those are missing.
    """
    opening_rows = [
        dict(zip(_OPENING_TOTALS_SCHEMA.names, (day, *totals)))
        for day, totals in opening_totals.items()
    ]
    opening_df = records.sparkSession.createDataFrame(
        pa.Table.from_pylist(opening_rows, _OPENING_TOTALS_SCHEMA)
    )
    batch_start = interval_start("arrived_at", TRIGGER_SECONDS).alias("batch_start")
    intervals_df = records.groupBy(utc_day("arrived_at").alias("day"), batch_start).agg(
        *totals_aggregates(state)
    )
    running_totals = {
        f"{metric}_so_far": F.expr(
            f"opening_{metric} + sum({metric}) OVER (PARTITION BY day ORDER BY batch_start)"
        )
        for metric in Tally._fields
    }
    return (
        intervals_df.join(opening_df, "day", "left")
        .withColumns(running_totals)
        .selectExpr(
            "batch_start",
            "records AS batch_count",
            "if(amounts > 0, total, NULL) AS batch_total",
            "records_so_far AS cumulative_count",
            f"if(amounts_so_far > 0, CAST(total_so_far AS {TOTAL}), NULL) AS cumulative_total",
        )
    )


class ArchiveRecords(StreamJob):
    """Appends the records of all states to an archive, and reports their count and one state's funded total.

        folder/
          quarantine/   rejected lines with their source and rejection reason
          report/       one row per 10-second interval in which records arrived

    ``ArchiveRecords(archive, folder).watch(incoming)`` runs it on a folder of text files. Cumulative metrics cover
    the whole archive, including other writers' records. Using a new folder with the same archive resets the job
    but keeps all archived data.

    A watched file's arrival time is its processing time. Arrival times are clamped to be no earlier than those of
    previous batches, regardless of the source or clock, so cumulative metrics never go backwards.
    """

    arrives_on_pickup = True

    def __init__(
        self,
        archive: Archive,
        folder: str,
        state: str = DEFAULT_STATE,
        reading: Reading = Reading.LEGACY,
    ) -> None:
        super().__init__(archive.spark, folder)
        self.archive = archive
        self.state = state
        self.reading = reading
        self.ledger = Ledger(archive, state)
        self.quarantine = SegmentedTable(
            self.spark, f"{folder}/quarantine", tables.QUARANTINE_SCHEMA
        )
        self.report = SegmentedTable(self.spark, f"{folder}/report", _REPORT_SCHEMA)

    def write_batch(self, batch: DataFrame, name: str) -> None:
        if self.report.has(name):
            return
        lines = ingest.parse_lines(numbered(batch), reading=self.reading)
        with cached(ingest.without_record_text(lines)) as parsed_df:
            self.quarantine.add(name, ingest.rejected(parsed_df))
            records = ingest.filter_accepted(parsed_df)
            if high_water_mark := self.recall(
                f"reported-until/{batch_number(name) - 1}"
            ):
                min_arrival = F.timestamp_micros(F.lit(high_water_mark))
                records = records.withColumn(
                    "arrived_at", F.greatest("arrived_at", min_arrival)
                )
            daily_totals, latest_arrival = compute_daily_totals(records, self.state)
            self.remember(
                f"reported-until/{batch_number(name)}",
                latest_arrival or high_water_mark,
            )
            if daily_totals:
                self.ledger.append(name, records, Tally.sum_of(daily_totals.values()))
                self.report.add(
                    name,
                    build_interval_report(
                        records, self.state, self._openings(name, daily_totals)
                    ),
                )

    def result(self) -> DataFrame:
        """Return the report, merging intervals that were split across micro-batches."""
        intervals = self.report.read().groupBy("batch_start")
        return intervals.agg(
            F.expr("sum(batch_count) AS batch_count"),
            total("batch_total").alias("batch_total"),
            F.expr("max(cumulative_count) AS cumulative_count"),
            F.expr("max_by(cumulative_total, cumulative_count) AS cumulative_total"),
        )

    def _openings(self, name: str, days: Mapping[date, Tally]) -> dict[date, Tally]:
        """Log a newly archived batch and return the archive's opening totals for each day in the batch."""
        self._log("batch", name, Tally.sum_of(days.values()))
        try:
            archive_totals = self.ledger.whole_archive()
        except Exception:
            # Unlike a failed write, a failure here must not block ingestion.
            log.exception("%s: no cumulative figures", name)
            return {}
        self._log("archive", name, archive_totals)
        opening_totals = {}
        for day in sorted(days, reverse=True):
            opening_totals[day] = archive_totals = archive_totals.without(days[day])
        return opening_totals

    def _log(self, scope: str, name: str, totals: Tally) -> None:
        log.info(
            "%s: %s has %d records, with %s funded in %s",
            name,
            scope,
            totals.records,
            totals.total,
            self.state,
        )


def stream_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all file drops into a copy of the archive and return the report."""
    job = ArchiveRecords(
        Archive.copy_of(tables.loan_archive(spark, data_dir)),
        create_scratch_folder(spark, "archiving"),
    )
    return replay(job, tables.loan_drops(spark, data_dir))
