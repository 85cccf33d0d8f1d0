"""Tests for the output written by the batch jobs."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from loanloom.layout import NAME_ORDER
from loanloom.operators import totals
from loanloom.plans import funding_report
from loanloom.plans.file_load import load_whole_files
from loanloom.plans.funding_report import (
    BatchSettings,
    ExtractMismatchError,
    run_batch_jobs,
)
from loanloom.plans.listings import query_loans
from loanloom.plans.state_extracts import write_state_extracts
from loanloom.quality.validation import validate_records
from loanloom.sources import tables
from tests.datasets import (
    FOOTER,
    HEADER,
    STATES,
    archive_row,
    drop_file,
    feed_rows,
    loan_line,
)
from tests.support import assert_same_rows, create_table_df, create_feed_df, settings

EXPORT_LINES = [
    HEADER,
    loan_line(funded_amt="12300000"),
    loan_line(funded_amt="", policy_code="3"),
    loan_line(funded_amt="0.005", address_state="il"),
    loan_line(funded_amt="700", address_state="NY", policy_code="2"),
    loan_line(30),
    "",
    FOOTER,
]


@pytest.fixture
def batch(tmp_path):
    drop_file(tmp_path / "in", "export.csv", 0, EXPORT_LINES)
    return BatchSettings(str(tmp_path / "in"), str(tmp_path / "out"))


def test_funding_report_overwrites_extract_audit_and_quarantine(
    spark, batch, tmp_path, capsys
):
    run_batch_jobs(spark, replace(batch, state="NY"), ["csv_extract"])
    report_df = run_batch_jobs(spark, batch, ["csv_extract"])["csv_extract"]

    assert_same_rows(
        report_df, [(4, 4, 1, 2, Decimal("12300000.00"), 1, Decimal("12300000.01"), 0)]
    )
    csv_text = "".join(
        file.read_text() for file in (tmp_path / "out" / "csv_extract").glob("*.csv")
    )
    assert sorted(csv_text.splitlines()) == [
        "IL,55000,,A,RENT,7.35,10000,3,36 months",
        "IL,55000,12300000,A,RENT,7.35,10000,1,36 months",
    ]
    rejected = [
        (1, HEADER, "header"),
        (6, loan_line(30), "short"),
        (7, "", "empty"),
        (8, FOOTER, "footer"),
    ]
    assert_same_rows(
        spark.read.parquet(batch.folder("quarantine")),
        [("export.csv", *row) for row in rejected],
    )
    audit_df = spark.read.parquet(batch.folder("policy_audit"))
    assert_same_rows(
        audit_df.select("file_name", "line_no", "policy_code"), [("export.csv", 3, "3")]
    )
    assert tuple(spark.table(funding_report.RECORDS_VIEW).columns) == NAME_ORDER
    assert "address_state: string (nullable = true)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "state, figures",
    [("IL", (2, Decimal("12300000.00"), "12300000.00", 1)), ("ZZ", (0, None, None, 0))],
)
def test_parquet_extract_preserves_custom_column_names_even_when_empty(
    spark, batch, state, figures
):
    names = " asked, paid.out ,t,r,g,h,i, the state,p"
    reports = run_batch_jobs(
        spark, replace(batch, state=state, column_names=names), ["parquet_extract"]
    )
    assert_same_rows(
        reports["parquet_extract"], [(*figures, "asked,paid.out,t,r,g,h,i,the state,p")]
    )


def test_verify_extracts_raises_on_mismatch(spark, batch, tmp_path):
    parsed_df = funding_report.parse_export(spark, batch)
    funding_report.csv_extract_job(parsed_df, batch)
    (tmp_path / "out" / "csv_extract" / "stray.csv").write_text(
        "IL,1,1,A,RENT,1,1,1,36 months\n"
    )
    with pytest.raises(ExtractMismatchError):
        funding_report.verify_extracts(parsed_df, batch, ["csv_extract"])


def test_batch_settings_rejects_wrong_column_count():
    with pytest.raises(ValueError):
        BatchSettings("in", "out", column_names="a, b")


def test_funded_total_is_null_without_valid_amounts(spark):
    loans_df = create_table_df(
        spark,
        "loan_archive",
        [archive_row(funded_amt="NaN"), archive_row(address_state=None)],
    )
    assert_same_rows(totals.funded_total_state(loans_df, "IL"), [(None, None, 1)])
    assert_same_rows(totals.funded_total_policy(loans_df, "2"), [(None, None, 0)])


def test_state_parameter_is_safe_from_sql_injection(spark):
    injection = "IL' OR '1'='1"
    lines_df = create_feed_df(spark, [loan_line(), loan_line(address_state=injection)])
    assert_same_rows(
        query_loans(lines_df, state=injection).select("address_state"), [(injection,)]
    )


def test_short_line_rejects_file_or_fails_job_in_strict_mode(spark, tmp_path):
    good_rows = feed_rows([HEADER, loan_line()], "good.csv")
    bad_rows = feed_rows([loan_line(), loan_line(30)], "cut.csv")
    lines_df = create_table_df(spark, "loan_feed", good_rows + bad_rows)
    load_whole_files(lines_df, str(tmp_path))
    with pytest.raises(Exception, match="short line at cut.csv:2"):
        load_whole_files(lines_df, str(tmp_path), strict=True)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [("good.csv", 2, *archive_row())]
    )


def test_state_extracts_remove_stale_partitions(spark, tmp_path):
    def write_extracts(*states):
        loans_df = create_table_df(
            spark,
            "loan_archive",
            [archive_row(address_state=state) for state in states],
        )
        write_state_extracts(
            loans_df, create_table_df(spark, "state_codes", STATES), str(tmp_path)
        )

    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_extracts("NY", "IL")
        write_extracts("il", "ZZ")
    assert sorted(partition.name for partition in tmp_path.glob("*=*")) == [
        "extract_name=IL",
        "extract_name=OTHER",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "extract_name=IL")).select("address_state"),
        [("il",)],
    )


def test_validation_writes_each_record_once_as_clean_or_quarantined(
    spark, empty_data, tmp_path
):
    valid_fields = {"dti": "12", "last_payment_month": ""}
    bad_line = loan_line(**valid_fields, loan_id="", term="36", address_state="il")
    dictionary_df = tables.field_dictionary(spark, empty_data)
    states_df = tables.state_codes(spark, empty_data)
    validate_records(
        create_feed_df(spark, [loan_line(**valid_fields), bad_line, "short"]),
        dictionary_df,
        states_df,
        str(tmp_path),
    )

    clean_df = spark.read.parquet(str(tmp_path / "verdict=clean"))
    assert_same_rows(
        clean_df.select("line_no", "int_rate", "extra_55"), [(1, "7.35", "")]
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "verdict=quarantined"))
    assert_same_rows(
        quarantined_df.select("line", "problems.problem"),
        [(bad_line, ["missing", "malformed", "unknown_state"])],
    )
