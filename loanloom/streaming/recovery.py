"""Recovery drills on real input: crashes, restarts, backfills and compaction must not lose or duplicate records."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import total
from loanloom.layout import DEFAULT_STATE
from loanloom.operators.ingest import Reading, loan_records
from loanloom.operators.skew import aggregate_many_groups
from loanloom.sources import tables
from loanloom.sources.archive import Archive
from loanloom.sources.extracts import parquet_sink_append
from loanloom.sources.scratch import (
    eager_checkpoint,
    passing_folder,
    create_scratch_folder,
)
from loanloom.streaming.archiving import ArchiveRecords
from loanloom.streaming.landing import LandingTable
from loanloom.streaming.ledger import totals_aggregates

CRASH_AT = datetime(2024, 2, 1, tzinfo=UTC)
FRESH_START_AT = datetime(2024, 3, 1, tzinfo=UTC)


class _CrashAfterWriting(ArchiveRecords):
    """Simulates a crash after a batch is written but before Spark commits it to the checkpoint."""

    crashed = False

    def write_batch(self, batch: DataFrame, name: str) -> None:
        super().write_batch(batch, name)
        self.crashed = True
        raise RuntimeError("planned stop of the recovery drill")


def _stream_and_crash(archive: Archive, folder: str, landing: LandingTable) -> None:
    job = _CrashAfterWriting(archive, folder)
    try:
        job.catch_up(landing.stream())
    except StreamingQueryException:
        if not job.crashed:
            raise


def run_recovery_drill(
    archive: Archive, lines: DataFrame, crash_at: datetime, fresh_start_at: datetime
) -> DataFrame:
    """Stream the lines into the archive in three runs, and return the archive's records.

    The first run processes lines that arrived before ``crash_at`` and crashes. The second resumes, replays that batch
    and continues up to ``fresh_start_at``. The third starts without a checkpoint and reads a new landing table.
    """
    if fresh_start_at < crash_at:
        raise ValueError("the fresh start cannot come before the crash")
    spark = archive.spark
    arrived_at = F.col("arrived_at")
    temp_dir = create_scratch_folder(spark, "drill")

    landing = LandingTable(spark, f"{temp_dir}/landing")
    landing.deliver("before-crash", lines.where(arrived_at < crash_at))
    _stream_and_crash(archive, f"{temp_dir}/job", landing)

    landing.deliver(
        "after-crash",
        lines.where((arrived_at >= crash_at) & (arrived_at < fresh_start_at)),
    )
    ArchiveRecords(archive, f"{temp_dir}/job").catch_up(landing.stream())

    fresh_landing = LandingTable(spark, f"{temp_dir}/fresh-landing")
    fresh_landing.deliver("rest", lines.where(arrived_at >= fresh_start_at))
    ArchiveRecords(archive, f"{temp_dir}/fresh-job").catch_up(fresh_landing.stream())
    return archive.read()


def stream_archive_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the archive after streaming ``loan_drops`` into it across a crash and a checkpoint reset."""
    archive = Archive.copy_of(tables.loan_archive(spark, data_dir))
    return run_recovery_drill(
        archive, tables.loan_drops(spark, data_dir), CRASH_AT, FRESH_START_AT
    )


def measure_folder(
    spark: SparkSession, path: str, stage: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return one row of metrics on an archive folder's current contents, as seen by a plain Parquet reader."""
    df = spark.read.parquet(path)
    distinct_row_totals = aggregate_many_groups(
        df, df.columns, *totals_aggregates(state)
    )
    return eager_checkpoint(
        distinct_row_totals.select(
            F.lit(stage).alias("stage"),
            F.expr("coalesce(sum(records), 0) AS record_count"),
            F.expr("count(*) AS distinct_count"),
            total(F.expr("if(amounts > 0, total, NULL)")).alias("state_total"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
    )


def run_lifecycle_drill(
    archive: Archive, drops: DataFrame, exports: DataFrame, crash_at: datetime
) -> DataFrame:
    """Run the archive through its full lifecycle, and return metrics on its folder after each stage.

    A stream of the ``drops`` before ``crash_at`` crashes, a batch job backfills ``exports``, the folder is compacted,
    and the stream resumes: it replays the batch that has since been compacted, then processes the remaining lines.
    """
    spark = archive.spark
    stage_metrics = [measure_folder(spark, archive.path, "opened")]
    with passing_folder(spark, "drill") as temp_dir:
        landing = LandingTable(spark, f"{temp_dir}/landing")
        landing.deliver("before-crash", drops.where(F.col("arrived_at") < crash_at))
        _stream_and_crash(archive, f"{temp_dir}/job", landing)
        stage_metrics.append(measure_folder(spark, archive.path, "streamed"))

        parquet_sink_append(loan_records(exports, Reading.LEGACY), archive.path)
        stage_metrics.append(measure_folder(spark, archive.path, "backfilled"))

        archive.compact()
        stage_metrics.append(measure_folder(spark, archive.path, "compacted"))

        landing.deliver("after-crash", drops.where(F.col("arrived_at") >= crash_at))
        ArchiveRecords(archive, f"{temp_dir}/job").catch_up(landing.stream())
        stage_metrics.append(measure_folder(spark, archive.path, "resumed"))
    return reduce(DataFrame.union, stage_metrics)


def plain_archive_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on a copy of the archive, read as plain Parquet after a crash, backfill, compaction and resume."""
    archive = Archive.copy_of(tables.loan_archive(spark, data_dir))
    return run_lifecycle_drill(
        archive,
        tables.loan_drops(spark, data_dir),
        tables.loan_feed(spark, data_dir),
        CRASH_AT,
    )
