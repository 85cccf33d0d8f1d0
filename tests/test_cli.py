"""End-to-end CLI tests, from input text files to saved results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom.catalog import REPORTS
from loanloom.cli import main
from tests.datasets import (
    FIELDS,
    FOOTER,
    HEADER,
    STATES,
    arrow_table,
    drop_file,
    loan_line,
)

LINES = [
    HEADER,
    loan_line(loan_status="Fully Paid"),
    loan_line(loan_status="Charged Off", int_rate=20, as_of_date="2024-01-01"),
    loan_line(loan_id=2, address_state="NY"),
    FOOTER,
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns the saved rows, if any."""
    drop_file(tmp_path / "in", "export.csv", 0, LINES)
    (tmp_path / "data").mkdir()
    for table_name, rows in {"feed_fields": FIELDS, "state_codes": STATES}.items():
        pq.write_table(
            arrow_table(table_name, rows), tmp_path / "data" / f"{table_name}.parquet"
        )

    def run_command(command: str) -> list[dict] | None:
        result_path = tmp_path / f"result-{len(list(tmp_path.glob('result-*')))}"
        main(
            [
                "--save",
                str(result_path),
                *(arg.replace("@", f"{tmp_path}/") for arg in command.split()),
            ]
        )
        return pq.read_table(result_path).to_pylist() if result_path.exists() else None

    return run_command


@pytest.mark.parametrize(
    "command, rows",
    [
        ("batch @in @out --reading csv --state NY", 3),
        ("batch @in @out --job parquet_extract", 2),
        ("sql @in --state NY", 1),
        ("fields @in --names id,status --positions 0 16", 3),
        ("load-files @in @out --strict", 1),
        ("state-extracts @in @data @out", 2),
        ("validate @in @data @out", 6),
        ("merge-loans @in @book --name first", 2),
        ("refresh-totals @in @data @totals --name q4 --exports", 2),
        ("watch-files @in @job --since 2024-01-02 --once", 0),
        ("watch-ledger @in @archive @job --once", 1),
        ("watch-states @in @job --once", 2),
        ("watch-territories @in @data @job --once", 8),
        ("watch-quality @in @archive @job --once", 3),
        ("watch-late @in @job --once", 2),
    ],
)
def test_text_file_commands_return_expected_row_count(run, command, rows):
    assert len(run(command)) == rows


def test_scan_shows_schema_and_rows(run, capsys):
    run("scan @in")
    stdout = capsys.readouterr().out
    assert "_c55: string (nullable = true)" in stdout and "Charged Off" in stdout


def test_archive_lifecycle_from_streaming_ingest_to_compaction(run, capsys):
    archive = "@data/loan_archive.parquet"
    assert [
        row["cumulative_total"] for row in run(f"watch @in {archive} @job --once")
    ] == [19_950]
    assert {
        row["stage"]: row["record_count"]
        for row in run(f"archive-backfill @in {archive} --name q4")
    }["after"] == 6
    run(f"archive-compact {archive}")
    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert len(list(Path(superseded_dir).glob("*.parquet"))) == 2
    assert len(run("report parquet_scan @data")) == 6
    assert len(run(f"archive-release {archive} @data @out --k 3")) == 4
    run("compact @job/quarantine")
    assert len(run(f"archive-extract {archive} @out --state ny")) == 2
    assert {row["term_months"] for row in run(f"archive-typed {archive} @out")} == {36}
    assert sorted(
        row["record_count"] for row in run("report funded_by_state @data")
    ) == [2, 4]


def test_reports_and_models_run_on_loaded_exports(run):
    for _ in range(2):
        run("load-export @in @data --quarter 2023Q4")
    assert run("report record_count @data") == [{"record_count": 3}]
    run("train @data @model")
    probabilities = {
        row["line_no"]: row["probability"] for row in run("score @in @model")
    }
    assert probabilities[2] < 0.5 < probabilities[3]


def test_load_export_allows_same_file_name_across_quarters_but_rejects_modified_file(
    run, tmp_path
):
    drop_file(tmp_path / "other", "export.csv", 0, [loan_line(30)])
    run("load-export @in @data --quarter 2023Q3")
    run("load-export @other @data --quarter 2023Q4")
    with pytest.raises(SystemExit, match="2023Q3/export.csv has been loaded before"):
        run("load-export @other @data --quarter 2023Q3")
    with pytest.raises(SystemExit, match="several files"):
        run("load-export @{in,other} @data --quarter 2024Q1")
    rejected = sorted(
        (row["file_name"], row["line_no"]) for row in run("report rejected_lines @data")
    )
    assert rejected == [
        ("2023Q3/export.csv", 1),
        ("2023Q3/export.csv", 5),
        ("2023Q4/export.csv", 1),
    ]


def test_streaming_jobs_consume_landing_table(run):
    assert len(run("watch-land @in @landing --once")) == len(LINES)
    assert len(run("follow-reports @landing @reports --once")) == 3
    assert [
        row["new_status"] for row in run("follow-status @landing @status --once")
    ] == ["Charged Off"]


@pytest.mark.parametrize(
    "command, message",
    [
        ("scan @nowhere", "Path does not exist"),
        ("fields @in --names a,b --positions 1", "2 names for 1 positions"),
    ],
)
def test_user_error_exits_with_message_instead_of_traceback(run, command, message):
    with pytest.raises(SystemExit, match=message):
        run(command)


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in REPORTS)
