"""Report tests on small synthetic datasets, with hand-computed results covering ties, nulls and boundary values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from loanloom.catalog import REPORTS
from loanloom.layout import DECLARED_ORDER
from tests.datasets import (
    FIELD_NAMES,
    HEADER,
    NEW_YEAR,
    DEFAULT_RECORD,
    archive_row,
    drop_rows,
    feed_rows,
    field_values,
    loan_line,
    write_tables,
)
from tests.support import assert_same_rows

HOUR, DAY = 3_600, 86_400
DEFAULT_ROW = tuple(DEFAULT_RECORD[name] for name in DECLARED_ORDER)


class Example(NamedTuple):
    """Input tables and expected rows for a report. ``where`` filters a large result to the rows being checked."""

    result: Sequence[tuple]
    feed: Sequence[tuple] = ()
    drops: Sequence[tuple] = ()
    archive: Sequence[tuple] = ()
    where: str = "true"


def make_archive_rows(fields: str, *rows: tuple) -> list[tuple]:
    return [archive_row(**dict(zip(fields.split(), row, strict=True))) for row in rows]


def lines(fields: str, *rows: tuple) -> list[str]:
    return [loan_line(**dict(zip(fields.split(), row, strict=True))) for row in rows]


def reports(*rows: tuple) -> list[str]:
    """Build CSV lines from (loan ID, day of January 2024, status) tuples."""
    return [
        loan_line(loan_id=loan_id, as_of_date=f"2024-01-{day:02d}", loan_status=status)
        for loan_id, day, status in rows
    ]


def at(offset_seconds: float):
    return NEW_YEAR + timedelta(seconds=offset_seconds)


def make_footer_line(policy_code: int, amount: str) -> str:
    return f"Total amount funded in policy code {policy_code}:{amount}"


OPENER, BETWEEN, _, CLOSER = loan_line(description='first\nsays "so"\n\nlast').split(
    "\n"
)

ANALYTICS_EXAMPLES = {
    "funded_by_state": Example(
        archive=make_archive_rows(
            "address_state funded_amt",
            *[
                ("IL", 30),
                ("il", 10),
                ("NY", 40),
                ("NY", "n/a"),
                (None, 15),
                ("", 5),
                (" IL", None),
                ("OH", 0),
            ],
        ),
        result=[
            ("IL", 2, 40, 30, 0, 0.4, 1),
            ("NY", 2, 40, 40, 1, 0.4, 1),
            ("", 2, 20, 20, 0, 0.2, 3),
            ("OH", 1, 0, 0, 0, 0.0, 4),
            (" IL", 1, None, None, 1, None, None),
        ],
    ),
    "funded_cube": Example(
        archive=make_archive_rows(
            "grade loan_amt funded_amt int_rate",
            *[
                ("A", 100, 100, 10),
                ("A", 400, 300, 20),
                (None, 50, 60, "x"),
                ("B", 10, 0, 5),
                ("B", None, 9, 5),
            ],
        ),
        result=[
            (policy, grade, term, *metrics)
            for policy in ("1", None)
            for term in ("36 months", None)
            for grade, *metrics in [
                ("A", 2, 400, 1, 100, 17.5),
                ("", 1, 60, 0, 0, None),
                (None, 3, 460, 1, 100, 17.5),
            ]
        ],
    ),
    "territory_rollup": Example(
        archive=make_archive_rows(
            "address_state funded_amt",
            ("il", 1),
            ("NY", "x"),
            ("GU", 4),
            (None, 8),
            (" IL", 16),
        ),
        result=[
            ("Midland", "Lakeshore", "IL", 1, 1),
            ("Midland", "Lakeshore", "OH", 0, 0),
            ("Midland", "Lakeshore", None, 1, 1),
            ("Midland", None, None, 1, 1),
            ("Sunrise", "Unassigned", "NY", 1, 0),
            ("Sunrise", "Unassigned", None, 1, 0),
            ("Sunrise", None, None, 1, 0),
            ("Unassigned", "Breakers", "CA", 0, 0),
            ("Unassigned", "Breakers", None, 0, 0),
            ("Unassigned", "Unassigned", "GU", 1, 4),
            ("Unassigned", "Unassigned", "Unassigned", 2, 24),
            ("Unassigned", "Unassigned", None, 3, 28),
            ("Unassigned", None, None, 3, 28),
            (None, None, None, 5, 29),
        ],
    ),
    "state_grade_pivot": Example(
        archive=make_archive_rows(
            "address_state grade funded_amt",
            *[
                ("IL", "A", 1),
                ("il", "a", 2),
                ("IL", "G", 4),
                ("IL", " A", 8),
                ("IL", None, 16),
            ],
            *[("NY", "B", "x"), ("ZZ", "A", 32)],
        ),
        result=[("IL", 3, 0, 0, 0, 0, 0, 4, 24, 31), ("NY", 0, 0, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "top_loans_per_state": Example(
        feed=feed_rows(lines("funded_amt", *[(900,)] * 9, ("1E3",), ("n/a",)), "a.csv")
        + feed_rows([loan_line(funded_amt=900, address_state="il")], "Z.csv"),
        result=[
            ("IL", 1, "a.csv", 10, "1001", "A", 1000),
            ("IL", 2, "Z.csv", 1, "1001", "A", 900),
            *[
                ("IL", line_no + 2, "a.csv", line_no, "1001", "A", 900)
                for line_no in range(1, 9)
            ],
        ],
    ),
    "rate_percentiles": Example(
        archive=make_archive_rows("int_rate", (10,), (20,), (20,), (40,), (None,))
        + make_archive_rows(
            "grade term int_rate",
            ("B", " 60 months", 7),
            ("b", "60 months", 8),
            ("B", "060 months", 9),
        ),
        result=[
            ("A", 36, 4, 10, 13.0, 20.0, 34.0, 40),
            ("B", 60, 1, 7, 7.0, 7.0, 7.0, 7),
        ],
    ),
    "income_deciles": Example(
        archive=make_archive_rows(
            "annual_income funded_amt home_ownership",
            *[
                (10, 5, "rent"),
                ("1E1", 10, "RENT"),
                (10, 1, None),
                (20, 10, " OWN"),
                (40, 10, "OWN"),
                (0, 10, "OWN"),
            ],
        ),
        result=[
            (1, "RENT", 2, 10, 10, 15, 0.75),
            (1, "OTHER", 1, 10, 10, 1, 0.1),
            (7, "OTHER", 1, 20, 20, 10, 0.5),
            (9, "OWN", 1, 40, 40, 10, 0.25),
        ],
    ),
    "income_outliers": Example(
        archive=make_archive_rows(
            "annual_income",
            *zip([69, 70, 100, 105, 105, 105, 105, 105, 110, 140, 141, "141.0", "x"]),
        )
        + make_archive_rows("address_state annual_income", ("ny", 0), ("ZZ", -1)),
        result=[("IL", 69, 1, 100, 110), ("IL", 141, 2, 100, 110), ("NY", 0, 1, 0, 0)],
    ),
    "funding_concentration": Example(
        archive=make_archive_rows("funded_amt", *zip([10, 10, 30, 50, 0, None]))
        + make_archive_rows("address_state funded_amt", ("ny", 7), *[("OH", 5)] * 11),
        result=[
            ("IL", 4, 100, 140 / 400, 0.5, 1),
            ("NY", 1, 7, 0.0, 1.0, 1),
            ("OH", 11, 55, 0.0, 2 / 11, 6),
        ],
    ),
    "monthly_funding_trend": Example(
        feed=feed_rows(
            lines(
                "address_state issue_month funded_amt",
                *[
                    ("IL", "Jan-2022", 100),
                    ("il", "Jan-2023", 150),
                    ("NY", "Jan-2023", 5),
                    ("ZZ", "Jan-2020", 1),
                ],
            )
        ),
        result=[
            ("IL", date(2022, 1, 1), 1, 100, 100, None),
            *[("IL", date(2022, month, 1), 0, 0, 100, None) for month in range(2, 13)],
            ("IL", date(2023, 1, 1), 1, 150, 250, 1.5),
            *[("NY", date(2022, month, 1), 0, 0, 0, None) for month in range(1, 13)],
            ("NY", date(2023, 1, 1), 1, 5, 5, None),
        ],
    ),
    "vintage_loss_curves": Example(
        feed=feed_rows(
            lines(
                "loan_status funded_amt principal_paid last_payment_month",
                ("Charged Off", 100, "n/a", ""),
                ("Charged Off", 100, 120, "Feb-2021"),
                ("Charged Off", 100, 40, "Apr-2022"),
                ("charged off", 700, 0, "Apr-2022"),
            )
        ),
        result=[("2021Q1", 0, 2, 100, 100, 0.1), ("2021Q1", 13, 1, 60, 160, 0.16)],
    ),
    "grade_mix_drift": Example(
        feed=[
            ("q1", 1, "2023Q1", loan_line(grade="a")),
            ("q2", 1, "2023Q2", HEADER),
            ("q3", 1, "2023Q3", loan_line(grade="")),
            ("q4", 1, "2023Q4", loan_line(grade="Z")),
        ],
        result=[
            ("2023Q1", 1, None, None),
            ("2023Q3", 1, "2023Q1", 0.4 * math.log(3)),
            ("2023Q4", 1, "2023Q3", 0.0),
        ],
    ),
    "loan_survival_curves": Example(
        feed=feed_rows(
            lines(
                "loan_status last_payment_month as_of_date",
                ("Charged Off", "", "2023-12-31"),
                ("Current", "", "2021-05-31"),
                ("Fully Paid", "May-2021", "2023-12-31"),
                ("Charged Off", "Jul-2021", "2023-12-31"),
                ("Fully Paid", "Feb-2021", "2023-12-31"),
            )
        ),
        result=[
            ("A", 36, 0, 4, 1, 0, 0.25, 0.0),
            ("A", 36, 2, 3, 0, 1, 0.25, 0.25),
            ("A", 36, 4, 1, 1, 0, 0.75, 0.25),
        ],
    ),
    "k_anonymous_release": Example(
        archive=make_archive_rows(
            "address_state annual_income",
            *[("il", 10_000)] * 9 + [("IL", "19999.99"), ("OH", 10_000)],
            *[("IL", 20_000)] * 9 + [("OH", 20_000)],
            *[("NY", -1)] * 9 + [("ZZ", None)],
        ),
        result=[
            (*profile, "RENT", "A", 9975, Decimal("7.35"))
            for profile in [
                ("state", "IL", 10_000),
                ("territory", "Lakeshore", 20_000),
                ("all", "All", None),
            ]
            * 10
        ],
    ),
}

LOAN_BOOK_EXAMPLES = {
    "status_roll_rates": Example(
        feed=feed_rows(
            reports(
                (1, 5, "Late"), (1, 5, "Current"), (2, 5, "Current"), ("", 5, "Late")
            )
        ),
        drops=drop_rows(
            "z", 0, reports((1, 6, "Fully Paid"), (2, 5, "Late"), (3, 1, "Current"))
        )
        + drop_rows("a", 1, reports((1, 6, "Late"), (2, 9, ""))),
        result=[
            ("Current", "Late", 1, 0.5),
            ("Current", "No News", 1, 0.5),
            ("New", "Current", 1, 1.0),
        ],
    ),
    "month_end_balances": Example(
        feed=feed_rows([loan_line(open_principal=100)], "z"),
        drops=drop_rows(
            "a",
            80 * DAY,
            lines(
                "loan_id as_of_date loan_status open_principal",
                *[
                    (1001, "2023-12-31", "Late", 90),
                    (1001, "2024-03-01", "", "x"),
                    (2, "2024-02-29", "Late", 5),
                ],
                (2, "2024-04-01", "Current", 4),
            ),
        ),
        result=[
            (date(2023, 12, 31), "Late", 1, 90),
            (date(2024, 1, 31), "Late", 1, 90),
            (date(2024, 2, 29), "Late", 2, 95),
            (date(2024, 3, 31), "Late", 1, 5),
            (date(2024, 3, 31), "", 1, None),
        ],
    ),
    # One of the three transitions from Late is a charge-off. There are no transitions from Current.
    "charge_off_reserve": Example(
        feed=feed_rows(lines("loan_id loan_status", (1, "Late"), (4, "Late"))),
        drops=drop_rows(
            "a",
            0,
            lines(
                "loan_id as_of_date loan_status open_principal address_state",
                (1, "2024-01-31", "Charged Off", 50, "IL"),
                (2, "2024-01-02", "Late", 100, "il"),
                (3, "2024-03-31", "Current", 7, ""),
                (4, "2024-01-15", "late", 9, "IL"),
                (5, "2024-03-01", "Late", 0, "IL"),
            ),
        ),
        result=[
            ("IL", "Late", 1, 100, 1 - (2 / 3) ** 12, 100 - 100 * (2 / 3) ** 12),
            ("", "Current", 1, 7, 0.0, 0.0),
        ],
    ),
}

QUALITY_EXAMPLES = {
    "footer_reconciliation": Example(
        feed=feed_rows(
            [
                *lines("funded_amt", (9975,), ("x",)),
                make_footer_line(1, "1"),
                make_footer_line(1, " 9975"),
                make_footer_line(2, "5"),
            ],
            "a",
        )
        + feed_rows(
            [
                loan_line(),
                loan_line(policy_code="01"),
                make_footer_line(1, "9975"),
                make_footer_line(1, "n/a"),
            ],
            "b",
        ),
        result=[
            ("a", "1", 9975, 2, 9975, 0, "match"),
            ("a", "2", 5, 0, 0, -5, "mismatch"),
            ("b", "1", None, 1, 9975, None, "no_footer"),
            ("b", "2", None, 0, 0, None, "no_footer"),
        ],
    ),
    "parse_mode_diff": Example(
        feed=feed_rows(
            [
                HEADER,
                loan_line(),
                loan_line(home_ownership="own,joint"),
                ",".join(field_values()),
                "short",
            ]
        ),
        result=[
            ("export.csv", 3, "home_ownership", "owjoint", "own,joint"),
            *[
                ("export.csv", 4, name, None, value)
                for name, value in DEFAULT_RECORD.items()
            ],
        ],
    ),
    "header_drift": Example(
        feed=feed_rows([HEADER, "member_id"], "same")
        + feed_rows([loan_line(description="no member_id here")], "none")
        + feed_rows(
            [
                ",".join(
                    ["member_id", "loan_id", "", "Funded_amt", *FIELD_NAMES[4:], "term"]
                )
            ],
            "other",
        ),
        result=[
            ("none", "", "no_header", None, None),
            ("other", "loan_id", "moved", 0, 1),
            ("other", "member_id", "moved", 1, 0),
            ("other", "loan_amt", "missing", 2, None),
            ("other", "funded_amt", "missing", 3, None),
            ("other", "Funded_amt", "extra", None, 3),
        ],
    ),
    "header_mapped_records": Example(
        feed=feed_rows(
            [
                "B,7,5,C",
                "grade,member_id,funded_amt,grade",
                'C,7,""',
                "D,7,",
                "member_id,grade",
            ],
            "own",
        )
        + feed_rows([loan_line(), loan_line(51)], "none")
        + feed_rows(["member_id", loan_line()], "useless"),
        result=[
            ("own", 1, None, "5", None, None, "B", None, None, None, None),
            ("own", 3, None, "", None, None, "C", None, None, None, None),
            ("none", 1, *DEFAULT_ROW),
        ],
    ),
    "broken_line_recovery": Example(
        feed=feed_rows(
            [
                OPENER,
                BETWEEN,
                "",
                CLOSER,
                OPENER,
                loan_line(),
                CLOSER,
                OPENER,
                OPENER,
                CLOSER,
                OPENER,
            ],
            "a",
        )
        + feed_rows([CLOSER, OPENER, 'too short"'], "b"),
        result=[
            ("a", 1, 4, "1001", "9975", "IL", "1", "first says so  last"),
            ("a", 9, 2, "1001", "9975", "IL", "1", "first last"),
        ],
    ),
    "field_profile": Example(
        feed=feed_rows(
            lines(
                "loan_id member_id loan_amt",
                ("a", "", "1E1"),
                ("Z", " ", "9"),
                ("é🙂", "", ""),
            )
        ),
        where="field_pos IN (0, 1, 2, 51, 52)",
        result=[
            (0, 0, 3, 0, None, None, 2, "Z", 1),
            (1, 3, 0, 0, None, None, 0, None, 0),
            (2, 1, 2, 2, 9, 10, 3, "1E1", 1),
            (51, 0, 1, 3, 1, 1, 1, "1", 3),
        ],
    ),
    "duplicate_loans": Example(
        feed=feed_rows(
            lines(
                "loan_id funded_amt",
                (7, 10),
                (7, 10),
                ("07", 1),
                (8, 5),
                (8, "x"),
                ("", 1),
            ),
            "a",
        )
        + feed_rows(lines("loan_id funded_amt", (7, 300), ("", 1)), "Z"),
        result=[("7", 3, 2, 2, "Z", 20), ("8", 2, 2, 1, "a", 0)],
    ),
    "resent_files": Example(
        drops=drop_rows("a", 0, ["x", "y", HEADER])
        + drop_rows("Z", 0, ["y", "", "x"])
        + drop_rows("A", 5, ["x", "y"])
        + drop_rows("more", 9, ["x", "x", "y"])
        + drop_rows("noise", 1, [HEADER])
        + drop_rows("noise again", 2, [HEADER]),
        result=[("a", "Z", 2, at(0)), ("A", "Z", 2, at(5))],
    ),
    "partly_resent_files": Example(
        drops=drop_rows("b", 0, [HEADER, loan_line(), loan_line()])
        + drop_rows("a", 1, ["short"])
        + drop_rows("c", 1, [HEADER, loan_line(), "short", "new", "new"]),
        result=[("c", 4, 2, 9975, "a", 0.5)],
    ),
    "audit_sample": Example(
        feed=feed_rows(
            lines("funded_amt", ("0.01",), (-5,), ("249999.99",), ("250000.01",)), "a"
        )
        + feed_rows(lines("funded_amt", ("99999.99",)), "Z"),
        result=[
            ("a", 1, "1001", Decimal("0.01"), 100_000, 1),
            ("a", 4, "1001", Decimal("250000.01"), 600_000, 2),
        ],
    ),
    "inconsistent_records": Example(
        feed=feed_rows(
            [
                loan_line(
                    loan_amt=9975,
                    principal_paid="8774.51",
                    last_payment_month="Mar-2021",
                ),
                loan_line(
                    loan_amt="9974.99", principal_paid="8774.52", total_paid=8774
                ),
                loan_line(
                    loan_status="Fully Paid",
                    last_payment_month="Feb-2021",
                    as_of_date="2021-01-31",
                ),
                loan_line(loan_amt="", as_of_date="2021-02-30"),
            ],
            "a",
        ),
        result=[
            ("a", 2, "1001", "funded_above_request"),
            ("a", 2, "1001", "principal_above_funding"),
            ("a", 2, "1001", "principal_above_payments"),
            ("a", 3, "1001", "repaid_but_open"),
            ("a", 3, "1001", "paid_before_issue"),
            ("a", 3, "1001", "paid_after_report"),
            ("a", 3, "1001", "issued_after_report"),
        ],
    ),
    "restated_loan_terms": Example(
        feed=feed_rows(lines("loan_id funded_amt", (1, 12_000), (2, 900), ("", 1))),
        drops=drop_rows(
            "a",
            0,
            lines("loan_id funded_amt", (1, "1.2E4"), (2, "n/a"), (2, 1000), ("", 2)),
        ),
        result=[("2", "funded_amt", 2, "900.00", "1000.00")],
    ),
}

STREAMING_EXAMPLES = {
    "stream_dedup_records": Example(
        drops=drop_rows(
            "a",
            0,
            reports((1, 1, "second"), (1, 2, ""), (1, 2, "again"), ("", 1, "nameless")),
        )
        + drop_rows("Z", 0, reports((1, 1, "first")))
        + drop_rows(
            "A",
            80 * DAY,
            reports(
                (1, 1, "much later"), ("01", 1, "late but new"), (2, 32, "no such day")
            ),
        ),
        result=[
            ("1", date(2024, 1, 1), "Z", 1, at(0), "first", 9975),
            ("1", date(2024, 1, 2), "a", 2, at(0), "", 9975),
            ("01", date(2024, 1, 1), "A", 2, at(80 * DAY), "late but new", 9975),
        ],
    ),
    "stream_status_changes": Example(
        drops=drop_rows("Z", 0, reports((1, 5, "Current"), (2, 5, "Late")))
        + drop_rows(
            "a",
            0,
            reports((1, 4, "stale"), (1, 5, "current"), (1, 9, ""), (2, 7, "Late")),
        )
        + drop_rows("A", 80 * DAY, reports((1, 6, "Late"), (2, 6, "stale"))),
        result=[
            ("a", 2, "1", date(2024, 1, 5), "Current", "current"),
            ("A", 1, "1", date(2024, 1, 6), "current", "Late"),
        ],
    ),
    "stream_sliding_totals": Example(
        drops=drop_rows(
            "a",
            6 * HOUR - 1e-6,
            lines("address_state funded_amt", ("il", 10), ("NY", "x"), ("ZZ", "")),
        )
        + drop_rows("b", 6 * HOUR, lines("address_state funded_amt", ("OH", 5))),
        result=[
            (at(-18 * HOUR), "Lakeshore", 1, 10, 10),
            *[(at(hours * HOUR), "Lakeshore", 2, 15, 10) for hours in (-12, -6, 0)],
            (at(6 * HOUR), "Lakeshore", 1, 5, 5),
            *[
                (at(hours * HOUR), "Unassigned", 2, None, None)
                for hours in (-18, -12, -6, 0)
            ],
        ],
    ),
    "stream_state_totals": Example(
        drops=drop_rows(
            "b",
            1,
            lines("address_state funded_amt", ("IL", 10), ("IL", 10), ("", "n/a")),
        )
        + drop_rows(
            "a",
            2,
            [
                loan_line(address_state="il", funded_amt=""),
                loan_line(51, address_state=""),
            ],
        ),
        result=[("IL", 3, 20, 1, at(2)), ("", 1, None, 1, at(1))],
    ),
    "stream_pickup_ledger": Example(
        archive=make_archive_rows("address_state", (" IL",), (None,)),
        drops=drop_rows(
            "january",
            31 * DAY - 1,
            lines("address_state funded_amt", ("il", 20), ("NY", 1)),
        )
        + drop_rows("_a/b:c 100%+é*", 31 * DAY, lines("funded_amt", (3,)))
        + drop_rows("Z", 31 * DAY, lines("funded_amt", ("n/a",)))
        + drop_rows("no loans", 40 * DAY, [HEADER])
        + drop_rows("", 60 * DAY, lines("funded_amt", (100,))),
        result=[
            ("Z", 1, 1, None, 3, None),
            ("_a/b:c 100%+é*", 1, 1, 3, 4, 3),
            ("january", 2, 2, 20, 6, 23),
            ("", 3, 1, 100, 7, 123),
        ],
    ),
}

EXAMPLES = (
    ANALYTICS_EXAMPLES | LOAN_BOOK_EXAMPLES | QUALITY_EXAMPLES | STREAMING_EXAMPLES
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Return a future for each selected example. Reports run concurrently because small inputs leave cores idle."""

    def run_report(name, example_dir):
        example = EXAMPLES[name]
        data_dir = write_tables(
            example_dir, example.feed, example.drops, example.archive
        )
        return (
            REPORTS[name](spark.newSession(), data_dir).where(example.where).toArrow()
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].result)
