"""Tests for quality rules: text statistics against a Python reference, and robust estimates with injected outliers."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.quality import evaluate_quality, text_statistics
from loanloom.llm.robust import RobustEstimator, chi_square_quantile
from loanloom.sources.scratch import staged
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df_from_columns, get_physical_plan


def plain_counts(row):
    words = words_of(row[1])
    lines = [line for line in (row[1] or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in row[1] or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        row[0],
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_text_statistics_match_python_reference_without_shuffle(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "# ", "\n", "\r"], k=size))
        for size in range(80)
    ]
    texts += [
        f"a b c d e {generate_text(1, num_words)} a b c d e" for num_words in (39, 40)
    ] + ["a " * 5, "a " * 6, generate_text(2, 10)]
    rows = [*enumerate(texts), *edge_case_rows()]
    counts = text_statistics(with_conflicting_columns(documents(spark, rows)))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_same_rows(counts.select(*columns), map(plain_counts, rows))
    assert "Exchange" not in get_physical_plan(
        counts
    ) and "Python" not in get_physical_plan(counts)


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*args) for args in ((0.95, 1), (0.975, 6), (0.5, 2))
    ]
    assert quantiles == pytest.approx([3.841, 14.449, 1.386], abs=5e-4)


def test_estimator_resists_masking_by_clustered_outliers(spark, tmp_path):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([5, 5], covariance, 1_700)
    outliers = rng.normal([7, 3], 0.4, (300, 2))
    x0, x1 = np.vstack([inliers, outliers]).T
    points = create_df_from_columns(
        spark, point=np.arange(2_000), cohort=["all"] * 2_000, x0=x0, x1=x1
    ).repartition(3)
    estimator = RobustEstimator([0.01, 0.01], support=0.75)
    estimates = staged(estimator.fit(points, 50, str(tmp_path)))
    distances = (
        estimator.with_distance(points, estimates)
        .orderBy("point")
        .toPandas()
        .distance.to_numpy()
    )

    true_distances = np.einsum(
        "ij,jk,ik->i", inliers - 5, np.linalg.inv(covariance), inliers - 5
    )
    assert np.median(np.abs(distances[:1_700] / true_distances - 1)) < 0.15
    assert (distances[1_700:] > chi_square_quantile(0.999, 2)).all()


def test_evaluates_documents_by_source_cohort_with_language_fallback(spark):
    def generate_table_text(seed):
        return generate_text(seed, 200).replace(" ", " | ")

    inliers = [
        (seed, generate_text(seed, 20 + 5 * seed), "aa", "web") for seed in range(250)
    ]
    inliers += [
        (seed, generate_table_text(seed), "aa", None) for seed in range(300, 350)
    ]
    inliers += [
        (400, generate_text(400, 99), "aa", "tiny"),
        (401, generate_table_text(401), "rare", "web"),
        (402, generate_text(402, 20_000)),
    ]
    outliers = [
        (500, generate_table_text(500)),
        (501, generate_text(501, 200).upper()),
        (502, generate_table_text(502), "aa", "tiny"),
        (503, "too short"),
    ]
    rows = inliers + outliers + edge_case_rows()
    results = evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    kept_by_id = {row.doc_id: row.kept for row in results}
    assert len(results) == len(rows) and not any(
        row.kept and row.base_failed for row in results
    )
    assert all(kept_by_id[row[0]] for row in inliers) and not any(
        kept_by_id[row[0]] for row in outliers
    )


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(evaluate_quality(documents(spark, [])), [])


def test_report_agrees_with_quality_labels(spark, sample_data):
    labels = spark.read.parquet(f"{sample_data}/labels.parquet")
    pass_rates = (
        queries.quality_verdicts(spark, sample_data)
        .join(labels, "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.5
