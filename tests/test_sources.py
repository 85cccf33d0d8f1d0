"""Tests for text file sources, CSV and Parquet extracts, and scratch storage."""

from __future__ import annotations

import gzip
import re
from itertools import product
from types import SimpleNamespace

import pytest

from loanloom.sources import extracts, scratch, text
from loanloom.sources.filesystem import FileSystem
from tests import plain
from tests.datasets import drop_file, feed_rows
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    create_table_df,
    settings,
    collect_sorted_rows,
)


def test_raw_scan_infers_column_count_from_first_line(spark, tmp_path):
    drop_file(
        tmp_path,
        "export.csv",
        0,
        [" ", 'a,"b,c",d', "", "1", '1,"",3,4', '"open,quote', '"x""y", z ,back\\'],
    )
    raw_df = text.csv_scan_raw(spark, str(tmp_path))
    assert raw_df.dtypes == [("_c0", "string"), ("_c1", "string"), ("_c2", "string")]
    expected = [
        ("a", "b,c", "d"),
        ("1", None, None),
        ("1", None, "3"),
        ("open,quote", None, None),
    ]
    expected.append(('x"y', " z ", "back\\"))
    assert_same_rows(raw_df, expected)


def test_raw_scan_only_unquotes_fields_for_all_short_lines(spark, tmp_path):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",é ', repeat=length)
    ]
    drop_file(tmp_path, "export.csv", 0, lines)

    def unquote_field(field):
        quoted_match = re.fullmatch('"((?:[^"]|"")*)"?', field)
        return (quoted_match[1].replace('""', '"') if quoted_match else field) or None

    expected = [
        [
            unquote_field(field)
            for field in [*plain.split_csv_fields(line), "", "", ""][:4]
        ]
        for line in lines
        if line.strip()
    ]
    assert_same_rows(text.csv_scan_raw(spark, str(tmp_path), 4), expected)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    line_counts = {"large +100% é.csv": 3000, "small.csv": 3}
    for name, count in line_counts.items():
        drop_file(
            tmp_path,
            name,
            0,
            (
                f"line {line_no}" if line_no % 7 else ""
                for line_no in range(1, count + 1)
            ),
        )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"line 1\r\nline 2"))
    line_counts["packed.csv.gz"] = 2
    expected = [
        (name, n, f"line {n}" if n % 7 else "")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        assert_same_rows(text.export_lines(spark, str(tmp_path)), expected)


def test_multipart_restore_preserves_file_names_and_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text, "LINES_PER_PART", 4)
    rows = feed_rows(
        (f"line {index}" for index in range(50)), "_2023Q4/a:b +100% é.csv"
    )
    rows += feed_rows(["", "x"], "007")
    lines_df = create_table_df(spark, "loan_feed", rows[::-1])
    restored_path = text.restore_files(lines_df, str(tmp_path))
    assert len(list(tmp_path.rglob("*.txt"))) == 14
    assert_same_rows(
        text.export_lines(spark, restored_path), lines_df.drop("export_quarter")
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restore_deliveries_preserves_file_names_lines_and_mtimes(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(text, "LINES_PER_PART", 3)
    if not is_mounted:
        monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
    # Spark's writer keeps this suffix in directory names, and readers treat such directories as incomplete copies.
    copying_name = "a._COPYING_" if is_mounted else "a._COPYING_.csv"
    names = [
        "",
        "..",
        "plain.csv.gz",
        copying_name,
        "_a/b:c 100%+é*",
        "%2E",
        "{x}[y]?\\#='\"\t",
        "/file_part=1",
    ]
    mtimes_ms = [1_700_000_000_123 + 1_001 * index for index in range(len(names))]
    content = ["first", "", None, "é,\0", " last "]
    lines_df = create_table_df(
        spark,
        "loan_feed",
        [row for name in [*names, "unplanned"] for row in feed_rows(content, name)][
            ::-1
        ],
    )
    plan_df = create_df_from_columns(
        spark, file_name=names, delivery=[1, 2] * 4, modified=mtimes_ms
    )
    restored_path = text.restore_deliveries(
        lines_df, plan_df, f"file://{tmp_path}/the folder"
    )
    actual_df = text.drop_lines(spark, restored_path).selectExpr(
        "file_name", "unix_millis(arrived_at)", "line_no", "line"
    )
    assert_same_rows(
        actual_df,
        [
            (*file, n, line or "")
            for file in zip(names, mtimes_ms)
            for n, line in enumerate(content, 1)
        ],
    )
    second_delivery_df = (
        text.text_scan(spark, f"{restored_path}/delivery=2")
        .select("file_name")
        .distinct()
    )
    assert_same_rows(second_delivery_df, zip(names[1::2]))


def test_many_files_per_task_restores_config_on_exit(spark):
    keys = (
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        "spark.sql.files.openCostInBytes",
    )
    original_values = [spark.conf.get(key) for key in keys]
    with pytest.raises(OSError), text.many_files_per_task(
        spark
    ), text.many_files_per_task(spark):
        raise OSError
    assert [spark.conf.get(key) for key in keys] == original_values


def test_csv_extract_round_trips_special_characters(spark, tmp_path):
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a", \t\\#\r\n\0é', repeat=length)
    ]
    df = create_df_from_columns(
        spark, first=[*values, "", None], last=[*values[::-1], None, ""]
    )
    extracts.csv_sink(df, str(tmp_path))
    expected = [*zip(values, values[::-1]), (None, None), (None, None)]
    assert_same_rows(
        extracts.csv_extract_scan(spark, str(tmp_path), df.columns), expected
    )


def test_csv_sink_omits_header_and_leaves_empty_strings_unquoted(spark, tmp_path):
    (tmp_path / "stale.csv").write_text("old,old,old\n")
    extracts.csv_sink(
        create_df_from_columns(spark, a=["IL"], b=[""], c=["36 months"]), str(tmp_path)
    )
    assert (
        "".join(file.read_text() for file in tmp_path.glob("*.csv"))
        == "IL,,36 months\n"
    )


def test_parquet_overwrite_replaces_rows_and_append_adds_rows(spark, tmp_path):
    path = str(tmp_path)
    df = create_df_from_columns(spark, value=["a", None])
    extracts.parquet_sink_overwrite(create_df_from_columns(spark, other=[1]), path)
    extracts.parquet_sink_overwrite(df, path)
    assert_same_rows(extracts.parquet_scan(spark, path), df)
    extracts.parquet_sink_append(df, path)
    assert_same_rows(extracts.parquet_scan(spark, path), df.union(df))
    assert all(
        file.name.endswith(".snappy.parquet") for file in tmp_path.glob("part-*")
    )


def test_scratch_storage_uses_session_checkpoint_dir(spark, tmp_path):
    scratch.shared_root(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        spark.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
        try:
            staged_df = scratch.staged(spark.range(3))
        finally:
            spark.conf.unset(scratch.CHECKPOINT_SETTING)
    assert all(str(tmp_path) in file for file in staged_df.inputFiles())
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]


def test_scratch_storage_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=context))
