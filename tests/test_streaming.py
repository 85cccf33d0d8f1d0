"""The streaming jobs on text files in a watched folder: batches, restarts, replays and failures."""

from __future__ import annotations

import logging
import os
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loanloom.operators.increments import split_by_arrival
from loanloom.sources import segments, tables
from loanloom.sources.archive import Archive
from loanloom.sources.extracts import parquet_sink_append
from loanloom.sources.filesystem import FileSystem
from loanloom.streaming import dedup, ledger, routing, status, totals
from loanloom.streaming.archiving import ArchiveRecords, stream_archive_report
from loanloom.streaming.landing import LandFiles, LandingTable, replay
from loanloom.streaming.ledger import Ledger, Tally
from loanloom.streaming.pickup import AccountForFiles, deliver_in_stages
from loanloom.streaming.sources import stream_text_source
from tests.datasets import (
    FOOTER,
    HEADER,
    NEW_YEAR,
    archive_row,
    drop_file,
    drop_rows,
    loan_line,
)
from tests.support import assert_same_rows, create_table_df, run_reference_sql


def make_loan_line(state, amount):
    return loan_line(address_state=state, funded_amt=amount)


INPUT_BATCHES = [
    [
        HEADER,
        make_loan_line("IL", 1000),
        make_loan_line("il", 2000),
        make_loan_line("CA", 400),
    ],
    [make_loan_line("NY", 700)],
    [FOOTER, ""],
    [make_loan_line("IL", 500)],
]
EXPECTED_BATCH_METRICS = [(3, 3000, 3, 3000), (1, None, 4, 3000), (1, 500, 5, 3500)]


@pytest.fixture
def watched(tmp_path):
    for index, lines in enumerate(INPUT_BATCHES):
        drop_file(tmp_path / "watched", f"drop {index}.csv", 60 * index, lines)
    return tmp_path / "watched"


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "the archive"))


def get_batch_metrics(job):
    return job.result().drop("batch_start")


def fail(*_):
    raise OSError("storage is away")


def crash_before_commit(job, lines):
    """Run a job until it has written a batch, and stop it before Spark records that."""
    write = job.write_batch
    job.write_batch = lambda batch, name: fail(write(batch, name))
    with pytest.raises(StreamingQueryException, match="storage is away"):
        job.catch_up(lines)


def test_figures_per_batch_across_a_crash_a_restart_and_a_fresh_start(
    spark, watched, archive, tmp_path, caplog
):
    def lines():
        return stream_text_source(spark, str(watched), files_per_batch=1)

    folder = str(tmp_path / "job")
    with caplog.at_level(logging.INFO, "loanloom"):
        crash_before_commit(ArchiveRecords(archive, folder), lines())
        ArchiveRecords(archive, folder).catch_up(lines())
        job = ArchiveRecords(archive, folder).catch_up(lines())
    assert_same_rows(get_batch_metrics(job), EXPECTED_BATCH_METRICS)
    logged = [
        record.message
        for record in caplog.records
        if record.name.startswith("loanloom")
    ]
    assert len(logged) == 6 and logged[-1].endswith(
        "archive has 5 records, with 3500.00 funded in IL"
    )
    assert archive.read().count() == 5
    skipped = [
        ("drop 0.csv", 1, "header"),
        ("drop 2.csv", 1, "footer"),
        ("drop 2.csv", 2, "empty"),
    ]
    assert_same_rows(
        job.quarantine.read().select("file_name", "line_no", "reason"), skipped
    )

    drop_file(tmp_path / "elsewhere", "drop 0.csv", 600, [make_loan_line("IL", 100)])
    fresh = ArchiveRecords(archive, str(tmp_path / "fresh"))
    fresh.catch_up(stream_text_source(spark, str(tmp_path / "elsewhere")))
    assert_same_rows(get_batch_metrics(fresh), [(1, 100, 6, 3600)])


def test_a_running_stream_takes_new_files_and_counts_rows_of_batch_jobs(
    spark, archive, tmp_path
):
    drop_file(tmp_path / "watched", "first.csv", 1, [make_loan_line("IL", 1)])
    job = ArchiveRecords(archive, str(tmp_path / "job"))
    query = job.watch(str(tmp_path / "watched"), every_seconds=0.1)
    try:
        query.processAllAvailable()
        parquet_sink_append(
            create_table_df(spark, "loan_archive", [archive_row(funded_amt=20)]),
            archive.path,
        )
        drop_file(tmp_path, "second.csv", 2, [make_loan_line("IL", 300)])
        (tmp_path / "second.csv").rename(tmp_path / "watched" / "second.csv")
        # The first call may be answered by a look at the folder that was taken before the file came.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    report = job.result().orderBy("batch_start").collect()
    assert (
        sum(row.batch_count for row in report) == 2
        and sum(row.batch_total for row in report) == 301
    )
    assert report[-1][3:] == (3, 321)


@pytest.mark.parametrize("by_pickup", [True, False])
def test_counts_never_fall_when_an_older_file_comes_second(
    spark, archive, tmp_path, by_pickup
):
    watched = tmp_path / "watched"
    for name, seconds, loans in [
        ("newer.csv", 3_600, 5),
        ("noise.csv", 60, 0),
        ("older.csv", 0, 4),
    ]:
        drop_file(watched, name, seconds, [HEADER, *[make_loan_line("IL", 10)] * loans])
        job = ArchiveRecords(archive, str(tmp_path / "job"))
        query = (
            job.watch(str(watched), None)
            if by_pickup
            else job.start(stream_text_source(spark, str(watched)), None)
        )
        query.awaitTermination()
    report = job.result().orderBy("batch_start").collect()
    assert [row.cumulative_count for row in report] in ([5, 9], [9]) and report[
        -1
    ].cumulative_total == 90
    assert (report[0].batch_start.year > NEW_YEAR.year) == by_pickup
    assert spark.read.parquet(archive.path).count() == 9


class FileSystemSpy:
    """Stands in for a Hadoop file system, and counts its calls and the entries that they list."""

    def __init__(self, target, counts):
        self._target, self._counts = target, counts

    def __getattr__(self, method):
        def call(*arguments):
            result = getattr(self._target, method)(*arguments)
            self._counts.update(
                calls=1, entries=len(result or ()) if method == "globStatus" else 0
            )
            return result

        return call


def test_a_batch_costs_no_more_after_ten_thousand_earlier_ones(
    spark, tmp_path, monkeypatch
):
    def cost_of_a_batch(earlier):
        folder = tmp_path / str(earlier)
        counts = Counter()
        job = ArchiveRecords(Archive(spark, str(folder / "archive")), str(folder))
        outputs = {
            "archive": job.archive,
            "quarantine": job.quarantine,
            "report": job.report,
        }
        batch = create_table_df(
            spark, "loan_drops", drop_rows("drop.csv", 0, INPUT_BATCHES[0])
        )
        job.write_batch(batch, "stream-0")
        for name, table in outputs.items():
            # What the job's own batches leave behind, with the folder's time as the last of them left it.
            last_change = (folder / name).stat().st_mtime_ns
            for number in range(earlier):
                (folder / name / "_work" / "added" / f"earlier-{number}").touch()
                (folder / name / f"earlier-{number}.part-0.parquet").touch()
            os.utime(folder / name, ns=(last_change, last_change))
            table.files._hadoop = FileSystemSpy(table.files._hadoop, counts)
        monkeypatch.setattr(job.ledger, "_count_files", fail)
        job.write_batch(batch, "stream-1")
        assert job.ledger.whole_archive().records == 6
        return counts

    assert cost_of_a_batch(10_000) == cost_of_a_batch(10)


def test_files_keep_their_place_in_the_ledger_across_a_crash(
    spark, archive, tmp_path, monkeypatch
):
    watched = tmp_path / "watched"
    folder = str(tmp_path / "job")
    drop_file(watched, "newer.csv", 60, [make_loan_line("IL", 1)])
    crashing = AccountForFiles(archive, folder)
    monkeypatch.setattr(crashing.entries, "add", fail)
    with pytest.raises(StreamingQueryException, match="storage is away"):
        crashing.watch(str(watched), None).awaitTermination()
    drop_file(
        watched,
        "older.csv",
        -90 * 86_400,
        [make_loan_line("il", 20), make_loan_line("NY", 300)],
    )
    job = AccountForFiles(archive, folder)
    job.watch(str(watched), None).awaitTermination()
    assert_same_rows(
        job.result(), [("newer.csv", 1, 1, 1, 1, 1), ("older.csv", 2, 2, 20, 3, 21)]
    )


def test_a_delivery_takes_neither_a_task_nor_a_move_for_each_file(
    spark, archive, tmp_path, monkeypatch
):
    def tasks_so_far():
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().taskAttemptId())
            .first()
        )

    moves, publish = [], FileSystem.publish
    monkeypatch.setattr(
        FileSystem,
        "publish",
        lambda files, *paths: moves.append(paths) or publish(files, *paths),
    )
    numbers = range(1, 50 * spark.sparkContext.defaultParallelism + 200)
    lines = create_table_df(
        spark,
        "loan_drops",
        [
            row
            for n in numbers
            for row in drop_rows(f"{n}.csv", n, [make_loan_line("IL", 2)])
        ],
    )
    before = tasks_so_far()
    entries = deliver_in_stages(
        AccountForFiles(archive, str(tmp_path / "job")), lines, [F.lit(True)]
    )
    assert tasks_so_far() - before < len(numbers) / 2
    assert len(moves) < len(numbers) / 2
    assert_same_rows(entries, [(f"{n}.csv", 1, 1, 2, n, 2 * n) for n in numbers])


def test_a_replay_takes_more_batches_for_more_lines_and_gives_the_same_report(
    spark, awkward_data, tmp_path
):
    lines = tables.loan_drops(spark, awkward_data)
    size = lines.selectExpr("sum(octet_length(line) + 1)").first()[0]
    job = ArchiveRecords(
        Archive.copy_of(tables.loan_archive(spark, awkward_data)), str(tmp_path)
    )
    assert_same_rows(
        replay(job, lines, batch_bytes=size // 4 + 1),
        run_reference_sql(stream_archive_report, awkward_data),
    )
    assert 3 <= len(list(tmp_path.glob("_checkpoint/commits/[0-9]*"))) <= 4


def test_a_small_batch_reads_a_small_part_of_the_standings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "KEYED_FILE_ROWS", 50)
    job = status.StatusChanges(spark, str(tmp_path))
    known = [loan_line(loan_id=number) for number in range(1_000)]
    job.write_batch(
        create_table_df(spark, "loan_drops", drop_rows("all.csv", 0, known)), "stream-0"
    )

    scanned, scan = [], job.standings.scan
    monkeypatch.setattr(
        job.standings, "scan", lambda names: scanned.append(scan(names)) or scanned[-1]
    )
    news = drop_rows("one.csv", 1, [loan_line(loan_id=7, loan_status="Late")])
    job.write_batch(create_table_df(spark, "loan_drops", news), "stream-1")
    assert_same_rows(
        job.result().select("loan_id", "old_status", "new_status"),
        [("7", "Current", "Late")],
    )
    assert 0 < sum(rows.count() for rows in scanned) < 100
    job.standings.compact()
    assert (
        job.standings.read().count() == 1_000 and len(job.standings.data_files()) == 21
    )


def test_a_failed_cumulative_report_is_logged_and_the_stream_goes_on(
    spark, watched, archive, tmp_path, caplog
):
    job = ArchiveRecords(archive, str(tmp_path / "job"))
    job.ledger.whole_archive = fail
    job.catch_up(stream_text_source(spark, str(watched), files_per_batch=2))
    assert "no cumulative figures" in caplog.text
    assert_same_rows(
        get_batch_metrics(job),
        [(count, total, None, None) for count, total, *_ in EXPECTED_BATCH_METRICS],
    )
    assert archive.read().count() == 5


def test_a_failed_archive_write_fails_the_batch(
    spark, watched, archive, tmp_path, monkeypatch
):
    job = ArchiveRecords(archive, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(archive, "add", fail)
        job.catch_up(stream_text_source(spark, str(watched)))
    assert job.result().isEmpty()
    assert_same_rows(
        get_batch_metrics(job.catch_up(stream_text_source(spark, str(watched)))),
        EXPECTED_BATCH_METRICS,
    )


def test_the_ledger_reads_no_file_twice_and_follows_compaction(
    spark, archive, monkeypatch
):
    rows = create_table_df(
        spark,
        "loan_archive",
        [archive_row(), archive_row(funded_amt="n/a"), archive_row(address_state="ny")],
    )
    archive.add("first", rows)
    archive.add("second", rows)
    assert Ledger(archive, "IL").whole_archive() == Tally(6, 2, Decimal(19_950))
    with monkeypatch.context() as patch:
        patch.setattr(archive, "scan", fail)
        assert Ledger(archive, "IL").whole_archive() == Tally(6, 2, Decimal(19_950))
    assert Ledger(archive, "GU").whole_archive() == Tally(6, 0, Decimal(0))
    archive.compact()
    archive.add("third", rows)
    assert Ledger(archive, "IL").whole_archive() == Tally(9, 3, Decimal(29_925))
    archive.add("fourth", rows)
    monkeypatch.setattr(ledger, "MOST_NAMED_FILES", 0)
    assert Ledger(archive, "IL").whole_archive() == Tally(12, 4, Decimal(39_900))


def test_the_start_time_skips_the_backlog_and_outlives_a_restart(
    spark, watched, tmp_path
):
    def run(folder, since):
        return totals.FileTotals(spark, str(tmp_path / folder)).catch_up(
            stream_text_source(spark, str(watched)), since
        )

    run("job", NEW_YEAR + timedelta(seconds=60))
    drop_file(watched, "while down.csv", 300, [make_loan_line("il", "n/a")])
    new_files = [
        ("drop 1.csv", 1, 0, None, 0),
        ("drop 3.csv", 1, 1, 500, 0),
        ("while down.csv", 1, 1, None, 1),
    ]
    assert_same_rows(run("job", NEW_YEAR + timedelta(days=1)).result(), new_files)
    assert_same_rows(
        run("with backlog", None).result(), [("drop 0.csv", 3, 2, 3000, 0), *new_files]
    )


def test_a_replayed_batch_doubles_none_of_the_routed_outputs(spark, tmp_path):
    drop_file(
        tmp_path / "watched",
        "drop.csv",
        0,
        [HEADER, loan_line(), loan_line(policy_code="01"), loan_line(9)],
    )
    lines = stream_text_source(spark, str(tmp_path / "watched"))
    crash_before_commit(routing.RouteLines(spark, str(tmp_path / "job")), lines)
    job = routing.RouteLines(spark, str(tmp_path / "job")).catch_up(lines)
    assert_same_rows(job.archive.read(), [archive_row(), archive_row(policy_code="01")])
    assert_same_rows(job.audit.read().select("line_no", "policy_code"), [(3, "01")])
    assert_same_rows(
        job.quarantine.read().select("line_no", "reason"), [(1, "header"), (4, "short")]
    )


def test_late_records_go_to_a_side_table(spark, tmp_path):
    days = ["2023-12-28", "2023-12-29", "2024-01-05"]
    drop_file(
        tmp_path / "watched", "drop.csv", 0, [loan_line(as_of_date=day) for day in days]
    )
    job = routing.LateRecords(spark, str(tmp_path / "job"))
    job.catch_up(stream_text_source(spark, str(tmp_path / "watched")))
    assert_same_rows(job.late.read().select("line_no", "delay_days"), [(1, 4)])


def test_landing_numbers_and_stores_every_line_once(spark, watched, tmp_path):
    lines = stream_text_source(spark, str(watched), files_per_batch=3)
    crash_before_commit(LandFiles(spark, str(tmp_path / "loan_drops.parquet")), lines)
    LandFiles(spark, str(tmp_path / "loan_drops.parquet")).catch_up(lines)
    expected = [
        row
        for index, file in enumerate(INPUT_BATCHES)
        for row in drop_rows(f"drop {index}.csv", 60 * index, file)
    ]
    assert_same_rows(tables.loan_drops(spark, str(tmp_path)), expected)


JOBS = {
    totals.stream_state_totals: totals.StateTotals,
    totals.stream_sliding_totals: totals.TerritoryWindows,
    routing.stream_quarantine: routing.RouteLines,
    routing.stream_late_records: routing.LateRecords,
    dedup.stream_dedup_records: dedup.FirstReports,
    status.stream_status_changes: status.StatusChanges,
}


@pytest.mark.parametrize("report", JOBS, ids=lambda report: report.__name__)
def test_results_do_not_depend_on_batches_or_crashes(
    spark, awkward_data, tmp_path, report
):
    def new_job():
        extra = (
            [tables.state_codes(spark, awkward_data)]
            if JOBS[report] is totals.TerritoryWindows
            else []
        )
        return JOBS[report](spark, str(tmp_path / "job"), *extra)

    landing = LandingTable(spark, str(tmp_path / "landing"))
    for index, increment in enumerate(
        split_by_arrival(tables.loan_drops(spark, awkward_data), 2)
    ):
        landing.deliver(f"part-{index}", increment)
        crash_before_commit(new_job(), landing.stream())
        new_job().catch_up(landing.stream())
    assert_same_rows(new_job().result(), run_reference_sql(report, awkward_data))
