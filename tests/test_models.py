"""Evaluate the models against exact solutions, held-out loans and simple baselines."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loanloom.layout import GRADES
from loanloom.models import (
    anomalies,
    charge_off,
    forecast,
    grades,
    pricing,
    segmentation,
)
from loanloom.sources import tables
from tests import plain
from tests.datasets import STATES, archive_row, loan_line
from tests.support import assert_same_rows, create_table_df, create_feed_df

LINEAGE_COLUMNS = ["file_name", "line_no"]


@pytest.fixture(scope="module")
def loans(large_sample_data) -> pd.DataFrame:
    records = pd.DataFrame(plain.feed_records(large_sample_data))
    return records.assign(
        rate=records.int_rate.map(plain.number).astype(float),
        funded=records.funded_amt.map(plain.number).astype(float),
        issued=records.issue_month.map(plain.month),
    )


def test_rate_model_matches_numpy_least_squares(spark, any_data):
    rows = []
    for loan in plain.table(any_data, "loan_archive"):
        amount, income, rate = (
            plain.number(loan[name])
            for name in ("loan_amt", "annual_income", "int_rate")
        )
        term = plain.parse_term(loan["term"])
        if (
            loan["grade"] in GRADES
            and None not in (amount, income, rate, term)
            and min(amount, income) > 0
        ):
            is_renter = loan["home_ownership"] == "RENT"
            rows.append(
                [
                    1,
                    GRADES.index(loan["grade"]) + 1,
                    term,
                    math.log(amount),
                    math.log(income),
                    is_renter,
                    rate,
                ]
            )
    matrix = np.array(rows, dtype=float)
    coefficients, (sse,), *_ = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])
    names = ["intercept", *pricing.FEATURES]
    expected = [
        (name, value, len(rows), math.sqrt(sse / len(rows)))
        for name, value in zip(names, coefficients)
    ]
    assert_same_rows(pricing.rate_model(spark, any_data), expected)


@pytest.mark.parametrize(
    "flaw", ["everyone rents", "income is a multiple of the amount", "too few rows"]
)
def test_rate_model_returns_no_rows_when_rank_deficient(spark, flaw):
    rng = random.Random(1)
    rows = [
        archive_row(
            grade=rng.choice(GRADES),
            term=f"{rng.randint(1, 60)} months",
            loan_amt=amount,
            annual_income=3 * amount if "multiple" in flaw else rng.randint(1, 99_999),
            home_ownership="RENT" if "rents" in flaw else rng.choice(["RENT", "OWN"]),
        )
        for amount in rng.sample(range(1, 40_000), 5 if "few" in flaw else 200)
    ]
    assert (
        pricing.fit_rates(create_table_df(spark, "loan_archive", rows)).collect() == []
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_charge_off_model_is_calibrated_and_meets_baseline_auc_on_holdout(
    spark, large_sample_data, loans
):
    scored = (
        charge_off.charge_off_model(spark, large_sample_data)
        .toArrow()
        .to_pandas()
        .merge(loans, on=LINEAGE_COLUMNS)
    )
    assert len(scored) == len(loans.dropna(subset=["rate", "issued"]))
    assert scored.probability.between(0, 1).all()
    assert scored.label.equals(
        scored.loan_status.map({"Charged Off": 1.0, "Fully Paid": 0.0})
    )
    train, test = (scored[scored.data_split == split] for split in ("train", "test"))
    assert (
        len(train) + len(test) == scored.label.count()
        and train.issued.max() < date(2022, 1, 1) <= test.issued.min()
    )
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.005)
    assert (
        compute_roc_auc(test.probability, test.label)
        >= compute_roc_auc(test.rate, test.label) - 0.01
    )


def test_saved_charge_off_model_matches_trained_model_on_edge_cases(
    spark, awkward_data, tmp_path
):
    lines_df = tables.loan_feed(spark, awkward_data)
    model_path = str(tmp_path / "model")
    scored_df = charge_off.train_and_score(lines_df, model_path).select(
        *LINEAGE_COLUMNS, "probability"
    )
    assert scored_df.where(
        "probability IS NULL OR NOT probability BETWEEN 0 AND 1"
    ).isEmpty()
    assert_same_rows(charge_off.score_with_saved_model(lines_df, model_path), scored_df)


def test_probability_is_null_for_single_class_training_set(spark, tmp_path):
    lines = [
        loan_line(loan_status="Fully Paid"),
        loan_line(loan_status="Charged Off", issue_month="Jan-2022"),
    ]
    scored_df = charge_off.train_and_score(
        create_feed_df(spark, lines), str(tmp_path / "model")
    )
    assert_same_rows(
        scored_df.drop(*LINEAGE_COLUMNS), [(0, "train", None), (1, "test", None)]
    )


def test_grade_imputation_beats_nearest_median_rate_baseline(
    spark, large_sample_data, loans
):
    imputed = (
        grades.grade_imputation(spark, large_sample_data)
        .toArrow()
        .to_pandas()
        .merge(loans, on=LINEAGE_COLUMNS)
    )
    assert (
        len(imputed) == loans.rate.count()
        and imputed.predicted_grade.isin(GRADES).all()
    )
    assert imputed.filled_grade.equals(
        imputed.known_grade.fillna(imputed.predicted_grade)
    )
    assert (
        imputed.groupby(["int_rate", "term", "issue_month"])
        .predicted_grade.nunique()
        .max()
        == 1
    )
    labeled = imputed.dropna(subset="known_grade")
    assert len(labeled) == imputed.grade.str.upper().isin(GRADES).sum()
    medians = labeled.groupby("known_grade").rate.median()
    baseline = medians.index[
        np.abs(labeled.rate.to_numpy()[:, None] - medians.to_numpy()).argmin(axis=1)
    ]
    assert (labeled.predicted_grade == labeled.known_grade).mean() > (
        baseline == labeled.known_grade
    ).mean()


def test_grade_imputation_recovers_masked_grades(spark):
    rng = random.Random(2)
    true_grades = rng.choices(GRADES, k=600)
    rates = [
        5 + 3 * GRADES.index(grade) + rng.randint(0, 20) / 10 for grade in true_grades
    ]
    lines = [
        loan_line(grade=grade if index % 4 else "?", int_rate=rate, term="")
        for index, (grade, rate) in enumerate(zip(true_grades, rates))
    ]
    imputed = [
        row.filled_grade
        for row in grades.impute_grades(create_feed_df(spark, lines))
        .orderBy("line_no")
        .collect()
    ]
    assert imputed == true_grades


@pytest.mark.parametrize(
    "stated, predicted", [(["", "H"], None), (["a"], "A"), (["g", ""], "G")]
)
def test_grade_imputation_handles_zero_or_one_labeled_row(spark, stated, predicted):
    imputed_df = grades.impute_grades(
        create_feed_df(spark, [loan_line(grade=grade) for grade in stated])
    )
    assert [row.predicted_grade for row in imputed_df.collect()] == [predicted] * len(
        stated
    )


def assert_cluster_quality(result: pa.Table) -> None:
    segmented = result.to_pandas().astype(float)
    segmented = segmented.loc[segmented.index.repeat(segmented.record_count)]
    points = np.column_stack(
        [
            np.log(segmented.annual_income),
            np.log(segmented.funded_amt),
            segmented.int_rate,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segmented.segment.to_numpy(dtype=int) - 1
    assert (
        set(labels) == set(range(6))
        and segmented.groupby("segment").int_rate.mean().is_monotonic_increasing
    )
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_segments_are_compact_and_numbered_by_rate(spark, any_data):
    feature_columns = ["annual_income", "funded_amt", "int_rate"]
    archive = plain.table(any_data, "loan_archive")
    point_counts = Counter(
        tuple(plain.number(loan[name]) or 0 for name in feature_columns)
        for loan in archive
    )
    result = segmentation.loan_segments(spark, any_data).toArrow()
    assert_same_rows(
        result.drop_columns("segment"),
        [(*point, n) for point, n in point_counts.items() if min(point) > 0],
    )
    assert_cluster_quality(result)


def test_segmentation_converges_when_outlier_dominates_feature_scale(spark):
    rows = [archive_row(int_rate=rate**2 / 100) for rate in range(1, 60)] + [
        archive_row(int_rate=1e7)
    ]
    assert_cluster_quality(
        segmentation.segment_loans(
            create_table_df(spark, "loan_archive", rows)
        ).toArrow()
    )


@pytest.mark.parametrize("count", [1, 4, 6, 7])
def test_segment_count_matches_distinct_points_up_to_limit(spark, count):
    rows = [archive_row(int_rate=rate) for rate in range(1, count + 1)] + [
        archive_row(int_rate=1)
    ] * 500
    result_rows = (
        segmentation.segment_loans(create_table_df(spark, "loan_archive", rows))
        .orderBy("int_rate")
        .collect()
    )
    segments = [row.segment for row in result_rows]
    assert segments == sorted(segments) and set(segments) == set(
        range(1, min(count, 6) + 1)
    )


def test_extreme_outlier_gets_own_segment(spark):
    rows = [
        archive_row(funded_amt=amount, int_rate=amount % 9 + 1)
        for amount in range(100, 1100)
    ]
    result_df = segmentation.segment_loans(
        create_table_df(
            spark, "loan_archive", [*rows, archive_row(funded_amt=500, int_rate=1e6)]
        )
    )
    assert_same_rows(result_df.where("segment = 6").select("int_rate"), [(1_000_000,)])


def test_forecast_beats_naive_last_month_baseline(spark, large_sample_data, loans):
    forecasts = (
        forecast.funding_forecast(spark, large_sample_data).toArrow().to_pandas()
    )
    funded_loans = loans[loans.funded > 0]
    totals = funded_loans.groupby(
        [funded_loans.address_state.str.upper(), "issued"]
    ).funded.sum()
    actual = np.array(
        [totals.get(key, 0) for key in zip(forecasts.state_code, forecasts.issue_month)]
    )
    baseline = np.array(
        [totals.get((state, date(2023, 9, 1)), 0) for state in forecasts.state_code]
    )
    assert (forecasts.groupby("state_code").size() == 3).all()
    assert forecasts.actual_total.astype(float).to_numpy() == pytest.approx(actual)
    assert (
        np.abs(forecasts.forecast_total.to_numpy() - actual).sum()
        < np.abs(baseline - actual).sum()
    )


def test_forecast_does_not_leak_holdout_data(spark):
    history = [
        loan_line(issue_month=f"{month}-2023", funded_amt=100)
        for month in ("Jul", "Aug", "Sep")
    ]
    history += [
        loan_line(issue_month="Jan-1900", address_state="OH"),
        loan_line(funded_amt=-5, address_state="CA"),
    ]
    holdout = [
        loan_line(issue_month="Nov-2023", funded_amt=7000),
        loan_line(issue_month="Oct-2023", address_state="NY"),
    ]
    forecast_df = forecast.forecast_funding(
        create_feed_df(spark, history + holdout),
        create_table_df(spark, "state_codes", STATES),
    )
    expected = [
        ("IL", date(2023, month, 1), 7000 * (month == 11), 100.0)
        for month in (10, 11, 12)
    ]
    assert_same_rows(
        forecast_df,
        expected + [("OH", date(2023, month, 1), 0, 0.0) for month in (10, 11, 12)],
    )


def test_forecast_adapts_to_level_shift(spark):
    rng = random.Random(1)
    months = [date(2021 + index // 12, index % 12 + 1, 1) for index in range(33)]
    amounts = [*(rng.randint(9_900, 10_100) for _ in months[1:]), 12_000]
    history = [
        loan_line(issue_month=f"{month:%b-%Y}", funded_amt=amount)
        for month, amount in zip(months, amounts)
    ]
    forecasts = forecast.forecast_funding(
        create_feed_df(spark, history), create_table_df(spark, "state_codes", STATES)
    ).collect()
    assert [row.forecast_total for row in forecasts] == pytest.approx(
        [12_000] * 3, rel=0.01
    )


def ordinary_loan(rng, **changes):
    grade_index = rng.randrange(7)
    defaults = {
        "grade": GRADES[grade_index],
        "int_rate": f"{6 + 3 * grade_index + rng.random():.2f}",
        "funded_amt": int(rng.lognormvariate(9.5, 0.5)),
        "annual_income": int(rng.lognormvariate(11, 0.4)),
        "dti": rng.randint(10, 30),
        "inquiries": rng.randint(0, 3),
        "revolving_use": rng.randint(20, 80),
    }
    return loan_line(**defaults | changes)


def test_rank_anomalies_returns_only_injected_anomalies(spark):
    make_loan = partial(ordinary_loan, random.Random(3))
    injected = [
        make_loan(
            loan_id="best grade at the worst rate", grade="A", int_rate=24, dti=""
        ),
        make_loan(loan_id="negative amount", funded_amt=-500),
        make_loan(loan_id="no income", annual_income=0),
        make_loan(loan_id="mistyped income", annual_income=9_999_999),
        make_loan(loan_id="audited anyway", annual_income=9_999_999, policy_code="9"),
        make_loan(loan_id="merely ungraded", grade="", int_rate=24),
    ]
    ranked_df = anomalies.rank_anomalies(
        create_feed_df(spark, [make_loan() for _ in range(500)] + injected)
    )
    first, *others = (
        ranked_df.select("place", "loan_id", "oddest_field").orderBy("place").collect()
    )
    assert first[:2] == (1, "best grade at the worst rate") and first.oddest_field in (
        "grade",
        "int_rate",
    )
    assert others == [
        (2, "negative amount", "funded_amt"),
        (3, "no income", "annual_income"),
        (4, "mistyped income", "annual_income"),
    ]


def test_rank_anomalies_handles_empty_column_and_ranks_all_ties_equally(spark):
    make_loan = partial(ordinary_loan, random.Random(4), dti="", inquiries=1)
    injected = [make_loan(loan_id="no income", annual_income=0)] * 120 + [
        make_loan(loan_id="tiny", funded_amt=25)
    ]
    unscored = loan_line(funded_amt="", annual_income="", int_rate="", grade="")
    lines_df = create_feed_df(
        spark, [make_loan() for _ in range(8_000)] + injected + [unscored]
    )
    assert_same_rows(
        anomalies.rank_anomalies(lines_df, above=5).select("place", "loan_id"),
        [(1, "no income")] * 120 + [(121, "tiny")],
    )
