"""Archive incoming files and track per-file totals in processing order, regardless of file age."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import TOTAL
from loanloom.layout import DEFAULT_STATE, NAME_ORDER
from loanloom.operators.ingest import Reading, records
from loanloom.sources import tables
from loanloom.sources.archive import Archive
from loanloom.sources.filesystem import FileSystem
from loanloom.sources.scratch import passing_folder, create_scratch_folder, staged
from loanloom.sources.segments import SegmentedTable
from loanloom.sources.text import many_files_per_task, restore_deliveries
from loanloom.streaming.job import StreamJob, batch_number
from loanloom.streaming.ledger import (
    Ledger,
    Tally,
    totals_aggregates,
    with_running_totals,
)

FIRST_DELIVERY = (datetime(2024, 2, 1, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC))

_ENTRY_SCHEMA = (
    f"file_name string, delivery int, record_count bigint, state_total {TOTAL}, "
    f"cumulative_count bigint, cumulative_total {TOTAL}"
)


class AccountForFiles(StreamJob):
    """Appends the records of incoming files to an archive, and one row per file to the ``entries`` table.

    Files are ordered by batch, then by modification time and name, so cumulative totals never move backwards. Each
    batch reads all available files, since a rate limit would split files with the same timestamp arbitrarily. The
    ``delivery`` column is fixed on a batch's first attempt: ``self.delivery`` if set, else the 1-based batch number.
    """

    takes_all_files = True

    def __init__(
        self,
        archive: Archive,
        folder: str,
        state: str = DEFAULT_STATE,
        reading: Reading = Reading.LEGACY,
    ) -> None:
        super().__init__(archive.spark, folder)
        self.reading = reading
        self.delivery: int | None = None
        self.ledger = Ledger(archive, state)
        self.entries = SegmentedTable(self.spark, f"{folder}/entries", _ENTRY_SCHEMA)

    def write_batch(self, batch: DataFrame, name: str) -> None:
        if self.entries.has(name):
            return
        delivery_id = self.remember(
            f"deliveries/{name}", self.delivery or batch_number(name) + 1
        )
        with passing_folder(self.spark, "pickup") as temp_dir:
            loans = staged(
                records(batch, reading=self.reading).select(
                    "file_name", "arrived_at", *NAME_ORDER
                ),
                temp_dir,
            )
            file_totals = staged(
                loans.groupBy("file_name", "arrived_at").agg(
                    *totals_aggregates(self.ledger.state)
                ),
                temp_dir,
            )
            batch_totals = Tally.of_table(file_totals)
            if batch_totals.records:
                self.ledger.append(name, loans, batch_totals)
                initial_totals = self.ledger.whole_archive().without(batch_totals)
                entries = with_running_totals(
                    file_totals, initial_totals, "arrived_at", "file_name"
                )
                file_metric_exprs = (
                    "records AS record_count",
                    "if(amounts > 0, total, NULL) AS state_total",
                )
                self.entries.add(
                    name,
                    entries.selectExpr(
                        "*", f"{delivery_id} AS delivery", *file_metric_exprs
                    ),
                )

    def result(self) -> DataFrame:
        return self.entries.read()


def deliver_in_stages(
    job: AccountForFiles, lines: DataFrame, conditions: Sequence[Column]
) -> DataFrame:
    """Restore stored lines as files, deliver them to a watched folder in stages, and return the job's entries.

    A file's modification time is its earliest ``arrived_at``, and it is assigned to the first delivery whose condition
    matches that time. Each delivery is written to its own folder and published with a single move.
    """
    spark = job.spark
    delivery_col = F.coalesce(
        *(
            F.when(condition, delivery_id)
            for delivery_id, condition in enumerate(conditions, 1)
        )
    )
    with passing_folder(spark, "deliveries") as temp_dir, many_files_per_task(spark):
        arrivals = lines.groupBy("file_name").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        manifest = arrivals.select(
            "file_name",
            delivery_col.alias("delivery"),
            F.unix_millis("arrived_at").alias("modified"),
        )
        fs = FileSystem(spark, temp_dir)
        restored_dir = restore_deliveries(lines, staged(manifest, temp_dir), temp_dir)
        fs.make_folder(f"{temp_dir}/watched")
        for delivery_id in range(1, len(conditions) + 1):
            if fs.exists(f"{restored_dir}/delivery={delivery_id}"):
                fs.publish(
                    f"{restored_dir}/delivery={delivery_id}",
                    f"{temp_dir}/watched/delivery-{delivery_id}",
                )
            job.delivery = delivery_id
            job.watch(f"{temp_dir}/watched", every_seconds=None).awaitTermination()
    return job.result()


def stream_pickup_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file and cumulative archive totals, with February's files delivered before the older ones."""
    job = AccountForFiles(
        Archive.copy_of(tables.loan_archive(spark, data_dir)),
        create_scratch_folder(spark, "pickup"),
    )
    (start, end), modified_at = FIRST_DELIVERY, F.col("arrived_at")
    conditions = [
        (modified_at >= start) & (modified_at < end),
        modified_at < start,
        modified_at >= end,
    ]
    return deliver_in_stages(job, tables.loan_drops(spark, data_dir), conditions)
