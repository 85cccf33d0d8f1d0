"""Tests for analytics that cannot be expressed in SQL, checked against brute-force Python implementations."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable
from decimal import Decimal

import pytest

from loanloom.analytics import (
    borrowers,
    cash_flows,
    correlations,
    distributions,
    job_titles,
)
from loanloom.layout import GRADES
from loanloom.sources import tables
from tests import plain
from tests.datasets import archive_row, loan_line
from tests.support import (
    assert_same_rows,
    create_table_df,
    create_feed_df,
    collect_sorted_rows,
)


def solve_annual_rate(
    present_value: Callable[[Decimal], Decimal],
    price: Decimal,
    lower_bound: str,
    upper_bound: str,
) -> float:
    """Return the annual rate at which present value equals price, bisecting the monthly growth factor at 28-digit precision."""
    low = Decimal(lower_bound)
    high = Decimal(upper_bound)
    for _ in range(75):
        middle = (low * high).sqrt()
        low, high = (middle, high) if present_value(middle) > price else (low, middle)
    return float(1200 * (low - 1))


def solve_annuity_rate(funded: Decimal, installment: Decimal, term: int) -> float:
    return solve_annual_rate(
        lambda growth: installment * (1 - growth**-term) / (growth - 1),
        funded,
        "1",
        "3",
    )


def test_implied_rates(spark, any_data):
    expected = []
    for loan in plain.feed_records(any_data):
        funded, installment, stated_rate = (
            plain.number(loan[name])
            for name in ("funded_amt", "installment", "int_rate")
        )
        term = plain.parse_term(loan["term"])
        if (
            None not in (funded, installment, term)
            and 0 < installment <= funded < term * installment
        ):
            rate = solve_annuity_rate(funded, installment, term)
            is_mismatch = (
                None if stated_rate is None else abs(rate - float(stated_rate)) > 0.25
            )
            expected.append(
                (
                    loan["file_name"],
                    loan["line_no"],
                    loan["loan_id"],
                    stated_rate,
                    rate,
                    is_mismatch,
                )
            )
    assert_same_rows(cash_flows.implied_rates(spark, any_data), expected)


def test_implied_rates_converge_for_extreme_loans(spark):
    installment = Decimal(1000)
    loans = [
        (
            term,
            (installment * (1 + (term - 1) * Decimal(fraction))).quantize(
                Decimal("0.01")
            ),
        )
        for term in (2, 3, 36, 999)
        for fraction in ("0", "0.001", "0.05", "0.3", "0.6", "0.9", "0.999", "0.99999")
    ]
    feed_df = create_feed_df(
        spark,
        [
            loan_line(term=f"{term} months", funded_amt=funded, installment=1000)
            for term, funded in loans
        ],
    )
    actual = [
        row.implied_rate
        for row in cash_flows.solve_implied_rates(feed_df).orderBy("line_no").collect()
    ]
    assert actual == pytest.approx(
        [solve_annuity_rate(funded, installment, term) for term, funded in loans],
        rel=1e-9,
    )


def test_realized_yield(spark, any_data):
    loans_by_grade = defaultdict(list)
    flows_by_grade = defaultdict(Counter)
    for loan in plain.feed_records(any_data):
        amounts = (loan["funded_amt"], loan["installment"], loan["total_paid"])
        funded, installment, paid = (plain.number(amount) or 0 for amount in amounts)
        issue_date = plain.month(loan["issue_month"])
        is_closed = loan["loan_status"] in ("Fully Paid", "Charged Off")
        if (
            is_closed
            and loan["grade"] in GRADES
            and issue_date
            and min(funded, installment, paid) > 0
        ):
            last_payment_date = plain.month(loan["last_payment_month"]) or issue_date
            months = max(
                1,
                12 * (last_payment_date.year - issue_date.year)
                + last_payment_date.month
                - issue_date.month,
            )
            payments = [min(installment, paid / months)] * (months - 1)
            flows_by_grade[loan["grade"]].update(
                dict(enumerate([*payments, paid - sum(payments)], 1))
            )
            loans_by_grade[loan["grade"]].append((funded, paid))

    def build_expected_row(grade):
        funded, paid = map(sum, zip(*loans_by_grade[grade]))
        flows = flows_by_grade[grade].items()
        rate = solve_annual_rate(
            lambda growth: sum(cash / growth**month for month, cash in flows),
            funded,
            "1e-30",
            "1e30",
        )
        return grade, len(loans_by_grade[grade]), funded, paid, rate

    assert_same_rows(
        cash_flows.realized_yield(spark, any_data),
        map(build_expected_row, loans_by_grade),
    )


def test_runoff_rounds_half_up_and_ends_at_maturity(spark):
    feed_df = create_feed_df(
        spark,
        [
            loan_line(
                open_principal="100.50",
                installment="0.50",
                int_rate="12",
                term="2 months",
            )
        ],
    )
    expected = [
        (1, 1, Decimal("1.01"), 0, Decimal("100.50")),
        (2, 1, Decimal("1.01"), Decimal("100.50"), 0),
    ]
    assert_same_rows(cash_flows.project_runoff(feed_df), expected)


def test_borrower_linkage(spark, any_data):
    loan_ids_by_key = defaultdict(list)
    for loan in plain.feed_records(any_data):
        profile = (
            loan["zip_prefix"],
            loan["first_credit_month"],
            loan["annual_income"],
            loan["emp_title"].lower(),
        )
        for match_key in (
            ("loan", loan["loan_id"]),
            ("member", loan["member_id"]),
            profile,
        ):
            if loan["loan_id"] and all(match_key):
                loan_ids_by_key[match_key].append(loan["loan_id"])
    borrower_by_loan = plain.find_connected_components(
        [(ids[0], other_id) for ids in loan_ids_by_key.values() for other_id in ids]
    )
    loan_counts = Counter(borrower_by_loan.values())
    assert_same_rows(
        borrowers.borrower_linkage(spark, any_data),
        [
            (loan_id, borrower_id, loan_counts[borrower_id])
            for loan_id, borrower_id in borrower_by_loan.items()
        ],
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 5:
        return False
    prefix_len = next(
        (index for index, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def usual_spellings(titles: list[str]) -> list[tuple]:
    counts = Counter(title.lower() for title in titles if title)
    ranked = sorted(counts, key=lambda title: (-counts[title], title))
    canonical_by_title = {
        title: next(
            candidate
            for candidate in ranked
            if candidate == title or is_one_edit_apart(title, candidate)
        )
        for title in counts
    }
    return [
        (title, counts[title], canonical, counts[canonical])
        for title, canonical in canonical_by_title.items()
    ]


def test_job_title_spelling(spark, any_data):
    titles = [loan["emp_title"] for loan in plain.feed_records(any_data)]
    assert_same_rows(
        job_titles.job_title_spelling(spark, any_data), usual_spellings(titles)
    )


@pytest.mark.parametrize("piece_length", [2, 3, job_titles.PIECE_LENGTH])
def test_canonical_spellings_with_many_similar_titles(spark, monkeypatch, piece_length):
    monkeypatch.setattr(job_titles, "PIECE_LENGTH", piece_length)
    rng = random.Random(5)
    titles = ["".join(rng.choices("ab😀ｚ", k=rng.randint(4, 7))) for _ in range(1200)]
    spellings_df = job_titles.find_canonical_spellings(
        create_feed_df(spark, [loan_line(emp_title=title) for title in titles])
    )
    assert_same_rows(spellings_df, usual_spellings(titles))


def test_canonical_spellings_with_very_long_titles(spark):
    rng = random.Random(6)
    titles = []
    for length in (62, 63, 64, 65, 128, 2000, 30_000):
        base = "".join(rng.choices("abc", k=length))
        titles += [
            base,
            base,
            base + "x",
            "x" + base,
            base[:-1],
            base[:-1] + "y",
            base[:-2] + "zz",
        ]
    spellings_df = job_titles.find_canonical_spellings(
        create_feed_df(spark, [loan_line(emp_title=title) for title in titles])
    )
    assert_same_rows(spellings_df, usual_spellings(titles))


def test_all_titles_can_meet_frequency_threshold(spark):
    feed_df = create_feed_df(
        spark, [loan_line(emp_title=title) for title in ["a", "B", "c", "d", ""]]
    )
    assert_same_rows(
        job_titles.find_frequent_titles(feed_df, one_in=4),
        [(title, 1) for title in "abcd"],
    )


def test_correlation_is_null_for_constant_measure_or_single_observation(spark):
    rows = [
        archive_row(funded_amt=n, loan_amt=n**3, int_rate="0.1", annual_income="")
        for n in range(2, 40)
    ]
    rows.append(archive_row(funded_amt=1, loan_amt=1, int_rate="0.1", annual_income=5))
    actual = correlations.correlate_measures(
        create_table_df(spark, "loan_archive", rows)
    ).collect()
    correlated = [
        (a, b, spearman)
        for a, b, _, pearson, spearman in actual
        if (pearson, spearman) != (None, None)
    ]
    assert len(actual) == 10 and correlated == [("funded_amt", "loan_amt", 1.0)]


@pytest.mark.parametrize("data", ["large_sample_data", "awkward_data"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    valid_states = {row["state_code"] for row in plain.table(data_dir, "state_codes")}
    amounts_by_state = defaultdict(list)
    for loan in plain.table(data_dir, "loan_archive"):
        state, amount = (loan["address_state"] or "").upper(), plain.number(
            loan["funded_amt"]
        )
        if state in valid_states and amount is not None:
            amounts_by_state[state].append(amount)
            amounts_by_state["All"].append(amount)

    actual = collect_sorted_rows(distributions.approx_funded_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (state, pct)
        for state in sorted(amounts_by_state)
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for state, pct, count, amount in actual:
        sorted_amounts = sorted(amounts_by_state[state])
        assert count == len(sorted_amounts) and amount in sorted_amounts
        assert bisect_left(sorted_amounts, amount) <= (pct + 0.5) / 100 * count
        assert bisect_right(sorted_amounts, amount) >= (pct - 0.5) / 100 * count


@pytest.mark.parametrize("data", ["large_sample_data", "awkward_data"])
def test_approx_distinct_members_are_within_tolerance_and_ignore_duplicates(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    members_by_quarter = defaultdict(list)
    for loan in plain.feed_records(data_dir):
        if loan["member_id"]:
            members_by_quarter[loan["export_quarter"]].append(loan["member_id"])

    actual = collect_sorted_rows(borrowers.approx_distinct_borrowers(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (quarter, len(members_by_quarter[quarter]))
        for quarter in sorted(members_by_quarter)
    ]
    seen_members = set()
    for quarter, _, estimate, cumulative_estimate in actual:
        seen_members.update(members_by_quarter[quarter])
        assert (estimate, cumulative_estimate) == pytest.approx(
            (len(set(members_by_quarter[quarter])), len(seen_members)), rel=0.05, abs=2
        )

    feed_df = tables.loan_feed(spark, data_dir)
    assert [
        row[2:]
        for row in collect_sorted_rows(
            borrowers.estimate_distinct_members(feed_df.union(feed_df))
        )
    ] == [row[2:] for row in actual]
