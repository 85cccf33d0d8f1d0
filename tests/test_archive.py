"""Tests for segmented tables and the archive: idempotent writes, interrupted writes and compaction."""

from __future__ import annotations

import shutil
from contextlib import contextmanager
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest

from loanloom.layout import NAME_ORDER
from loanloom.operators import skew
from loanloom.operators.merging import sum_by_key
from loanloom.plans.archive_jobs import archive_compaction, backfill
from loanloom.sources import segments
from loanloom.sources.archive import Archive, CompactionError
from loanloom.sources.extracts import LayoutError, parquet_scan, parquet_sink_append
from loanloom.streaming.recovery import measure_folder
from tests.datasets import HEADER, archive_row, loan_line, write_tables
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    create_table_df,
    get_max_partition_share,
    create_feed_df,
)

ROWS = [
    archive_row(),
    archive_row(),
    archive_row(grade=None),
    archive_row(grade=""),
    (None,) * 9,
]


@pytest.fixture
def archive(spark, tmp_path):
    """Create an archive with three copies of ROWS: one appended by another job and two added as segments."""
    archive = Archive(spark, str(tmp_path / "archive"))
    df = create_table_df(spark, "loan_archive", ROWS)
    parquet_sink_append(df, archive.path)
    archive.add("first", df)
    archive.add("second", df)
    return archive


def assert_archive_rows(archive, expected):
    """Assert that both ``archive.read()`` and a direct Parquet read of its path return the expected rows."""
    assert_same_rows(archive.read(), expected)
    assert_same_rows(archive.spark.read.parquet(archive.path), expected)


@contextmanager
def stopping_at_rename(table, number):
    """Inject an OSError after ``number`` successful renames and assert that the block raises it."""
    original_publish = table.files.publish
    rename_counter = count()

    def publish_or_fail(*paths):
        if next(rename_counter) >= number:
            raise OSError("stopped")
        original_publish(*paths)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table.files, "publish", publish_or_fail)
        yield


def test_adding_existing_segment_is_noop(spark, archive):
    archive.add("first", create_table_df(spark, "loan_archive", ROWS[:1]))
    assert_archive_rows(archive, ROWS * 3)


@pytest.mark.parametrize("renames", range(4))
def test_segment_write_is_atomic_when_interrupted(spark, archive, renames):
    df = create_table_df(spark, "loan_archive", ROWS).repartition(2)
    with stopping_at_rename(archive, renames):
        archive.add("third", df)
    assert_archive_rows(archive, ROWS * (4 if renames else 3))
    archive.add("third", df)
    assert_archive_rows(archive, ROWS * 4)


@pytest.mark.parametrize("subfolder", ["day=1", "plain"])
def test_data_in_subfolder_raises_layout_error(spark, archive, subfolder):
    df = create_table_df(spark, "loan_archive", ROWS)
    parquet_sink_append(df, f"{archive.path}/{subfolder}")
    reopened = Archive(spark, archive.path)
    operations = (
        archive.read,
        archive.compact,
        lambda: parquet_scan(spark, archive.path),
        lambda: reopened.add("x", df),
    )
    for operation in operations:
        with pytest.raises(LayoutError, match=subfolder):
            operation()


def test_parquet_scan_reads_fully_partitioned_directory(spark, tmp_path):
    create_table_df(spark, "loan_archive", ROWS).write.partitionBy("grade").parquet(
        str(tmp_path / "parts")
    )
    assert parquet_scan(spark, str(tmp_path / "parts")).count() == len(ROWS)


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a=b", "a*"])
def test_rejects_unsafe_segment_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Archive(spark, str(tmp_path)).add(
            name, create_table_df(spark, "loan_archive", ROWS)
        )


def test_missing_archive_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Archive.existing(spark, str(tmp_path / "mistyped"))


def test_compaction_preserves_rows_and_segment_idempotency(spark, archive):
    assert archive.compact()
    assert len(archive.read().inputFiles()) == 1
    assert not archive.compact()
    archive.add("second", create_table_df(spark, "loan_archive", ROWS))
    assert_archive_rows(archive, ROWS * 3)


def test_compaction_respects_target_file_size(archive):
    total_bytes = sum(archive.files.sizes(f"{archive.path}/*.parquet").values())
    archive.compact(target_file_bytes=total_bytes // 3 + 1)
    assert len(archive.read().inputFiles()) == 3


def test_compaction_skips_large_files(spark, archive):
    large_segment_rows = [archive_row(annual_income=income) for income in range(20_000)]
    archive.add(
        "large", create_table_df(spark, "loan_archive", large_segment_rows).coalesce(1)
    )
    assert archive.compact(
        target_file_bytes=sum(archive.files.sizes(f"{archive.path}/large.*").values())
    )
    assert len(archive.data_files()) == 2 and archive.data_files("large")
    assert_same_rows(archive.read(), ROWS * 3 + large_segment_rows)


def test_compacted_file_is_splittable_by_row_group(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add(
        "many",
        spark.range(0, 600_000, 1, 4).selectExpr(
            *(f"string(id % 7) AS {name}" for name in NAME_ORDER)
        ),
    )
    assert archive.compact()
    (name,) = archive.data_files()
    metadata = pq.read_metadata(tmp_path / name)
    assert [
        metadata.row_group(index).num_rows for index in range(metadata.num_row_groups)
    ] == [250_000, 250_000, 100_000]


def test_measure_folder_scales_task_count_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 100, raising=False)
    rows = [
        archive_row(annual_income=min(number, 2_999), funded_amt=2, address_state="il")
        for number in range(4_000)
    ]
    parquet_sink_append(
        create_table_df(spark, "loan_archive", rows).coalesce(1), str(tmp_path)
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    metrics_df = measure_folder(spark, str(tmp_path), "opened")
    assert_same_rows(
        metrics_df, [("opened", 4_000, 3_000, 8_000, ",".join(NAME_ORDER))]
    )
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - previous_job_ids
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for stage in stages if (info := tracker.getStageInfo(stage)))
        >= 40
    )


def test_archive_compaction_counts_duplicates_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 100, raising=False)
    rows = [archive_row(annual_income=number) for number in range(4_000)]
    counts_df = archive_compaction(
        spark, write_tables(tmp_path, archive=rows + [(None,) * 9] * 1_000)
    )
    assert_same_rows(counts_df, [*((*row, 1) for row in rows), (*(None,) * 9, 1_000)])
    assert get_max_partition_share(counts_df) < 0.05


def test_superseded_paths_can_be_removed(spark, archive, tmp_path):
    archive.compact()
    archive.add("third", create_table_df(spark, "loan_archive", ROWS))
    archive.compact()
    for path in archive.superseded():
        shutil.rmtree(path)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert_same_rows(archive.read(), ROWS * 4)


def test_compaction_preserves_concurrently_added_segment(spark, archive):
    original_files = archive.data_files()
    archive.add("meanwhile", create_table_df(spark, "loan_archive", ROWS))
    archive.rewrite(original_files, archive.scan(original_files))
    assert_same_rows(archive.read(), ROWS * 4)


def test_slower_concurrent_compaction_fails(archive):
    original_files = archive.data_files()
    with pytest.raises(RuntimeError, match="another compaction"):
        archive.rewrite(
            original_files,
            archive.scan(original_files),
            verify=lambda _: archive.compact(),
        )
    assert_same_rows(archive.read(), ROWS * 3)


@pytest.mark.parametrize("renames", [0, 1, 2, 6])
def test_interrupted_compaction_never_exposes_inconsistent_data(
    spark, archive, renames
):
    with stopping_at_rename(archive, renames):
        archive.compact()
    if renames:
        with pytest.raises(Exception, match="compaction-in-progress"):
            spark.read.parquet(archive.path).count()
    assert_archive_rows(archive, ROWS * 3)
    archive.compact()
    assert len(archive.data_files()) == 1
    assert_archive_rows(archive, ROWS * 3)


@pytest.mark.parametrize(
    "damage", [lambda df: df.distinct(), lambda df: df.fillna("", "grade")]
)
def test_rejects_compaction_that_changes_rows(archive, monkeypatch, damage):
    original_rewrite = archive.rewrite
    monkeypatch.setattr(
        archive,
        "rewrite",
        lambda old_files, df, verify: original_rewrite(old_files, damage(df), verify),
    )
    with pytest.raises(CompactionError):
        archive.compact()
    assert_same_rows(archive.read(), ROWS * 3)


def test_rejects_compaction_that_would_drop_a_column(spark, tmp_path):
    parquet_sink_append(
        create_table_df(spark, "loan_archive", ROWS).selectExpr("*", "1 AS extra"),
        str(tmp_path),
    )
    with pytest.raises(CompactionError, match="extra"):
        Archive(spark, str(tmp_path)).compact()


def test_backfill_is_idempotent_and_skips_empty_input(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    amount = Decimal("19950.00")
    backfill(archive, create_feed_df(spark, [HEADER, ""]), "nothing")
    assert list(tmp_path.iterdir()) == []
    feed_df = create_feed_df(spark, [loan_line(), loan_line(address_state="il")])
    first_run_df = backfill(archive, feed_df, "q4")
    rerun_df = backfill(archive, feed_df, "q4")
    assert_same_rows(
        first_run_df,
        [
            ("before", 0, None, None),
            ("appended", 2, amount, amount),
            ("after", 2, amount, amount),
        ],
    )
    assert_same_rows(
        rerun_df,
        [
            ("before", 2, amount, amount),
            ("appended", 0, None, None),
            ("after", 2, amount, amount),
        ],
    )


def test_merge_on_read_table_auto_compacts_at_segment_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "COMPACT_AT_SEGMENTS", 3)
    table = segments.MergeOnReadTable(
        spark, str(tmp_path), "key string, hits bigint", sum_by_key(["key"])
    )
    for batch_id in [0, 1, 2, 3, 1, 4, 5]:
        table.upsert(
            f"batch-{batch_id}",
            create_df_from_columns(spark, key=["a", "a", None], hits=[1, 1, 1]),
        )
        assert len(table.data_files()) < 3
    assert_same_rows(table.read(), [("a", 12), (None, 6)])
