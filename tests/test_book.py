"""Tests for the loan table and monthly totals when incremental loads are replayed or interrupted."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from loanloom.book import monthly_totals
from loanloom.book.current import CurrentLoans
from loanloom.book.history import build_status_history
from tests.datasets import STATES, drop_rows, loan_line
from tests.support import assert_same_rows, create_table_df, create_feed_df


def report(loan_id, as_of_date, status, **overrides):
    return loan_line(
        loan_id=loan_id, as_of_date=as_of_date, loan_status=status, **overrides
    )


def fail(*_):
    raise OSError("interrupted")


def test_merge_is_order_independent_idempotent_and_recoverable(
    spark, tmp_path, monkeypatch
):
    exports_df = create_feed_df(
        spark, [report(1, "2023-12-31", "Current"), report(2, "2023-12-31", "Current")]
    )
    fresh = [
        report(1, "2024-02-01", "Late"),
        report(2, "2023-12-31", "Fully Paid"),
        report(3, "2024-01-05", "Current"),
    ]
    stale = [
        report(1, "2024-01-15", "Current"),
        report("", "2024-01-15", "Late"),
        report(4, "2024-02-30", "Late"),
    ]
    fresh_df = create_table_df(spark, "loan_drops", drop_rows("fresh.csv", 0, fresh))
    stale_df = create_table_df(spark, "loan_drops", drop_rows("stale.csv", 60, stale))

    loan_book = CurrentLoans(spark, str(tmp_path))
    loan_book.merge("fresh", fresh_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loan_book.loans, "upsert", fail)
        loan_book.merge("stale", stale_df)
    for batch_name, lines_df in [
        ("stale", stale_df),
        ("exports", exports_df),
        ("fresh", fresh_df),
    ]:
        loan_book.merge(batch_name, lines_df)

    expected_statuses = [("1", "Late"), ("2", "Fully Paid"), ("3", "Current")]
    assert_same_rows(
        loan_book.read().select("loan_id", "loan_status"), expected_statuses
    )
    assert_same_rows(
        loan_book.quarantine.read().select("line", "reason"),
        zip(stale[1:], ["no_loan_id", "no_valid_date"]),
    )


def test_refresh_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    totals = monthly_totals.MonthlyTotals(
        spark, str(tmp_path), create_table_df(spark, "state_codes", STATES)
    )
    totals.refresh(
        "exports",
        create_feed_df(
            spark, [loan_line(loan_id=1), loan_line(loan_id=2, issue_month="Apr-2021")]
        ),
    )
    unaffected_files = sorted(
        (tmp_path / "totals" / "issue_month=2021-04-01").iterdir()
    )

    late_lines = [
        loan_line(loan_id=3, funded_amt=25),
        loan_line(loan_id=2, funded_amt=1, issue_month="Apr-2021"),
    ]
    late_df = create_table_df(spark, "loan_drops", drop_rows("drop.csv", 0, late_lines))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(monthly_totals, "replace_partitions", fail)
        totals.refresh("drop", late_df)
    for batch_name in ("drop", "drop", "the-same-under-another-name"):
        totals.refresh(batch_name, late_df)

    assert (
        sorted((tmp_path / "totals" / "issue_month=2021-04-01").iterdir())
        == unaffected_files
    )
    expected = [
        (date(2021, 3, 1), "IL", 2, Decimal(10_000), 1),
        (date(2021, 4, 1), "IL", 1, Decimal(9975), 0),
    ]
    assert_same_rows(totals.read(), expected)


def test_reverting_to_earlier_status_starts_new_period(spark):
    updates = [
        (4, "Current"),
        (1, "Current"),
        (2, "Current"),
        (3, "Fully Paid"),
        (3, "Late"),
    ]
    lines_df = create_feed_df(
        spark, [report(1, f"2024-01-0{day}", status) for day, status in updates]
    )
    expected = [
        ("1", date(2024, 1, 1), date(2024, 1, 3), "Current", 2),
        ("1", date(2024, 1, 3), date(2024, 1, 4), "Late", 1),
        ("1", date(2024, 1, 4), None, "Current", 1),
    ]
    assert_same_rows(build_status_history(lines_df), expected)
