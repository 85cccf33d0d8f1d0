"""Flag multivariate outliers for manual review, such as a top-grade loan with a high interest rate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import grade_rank
from loanloom.layout import ORIGIN_COLUMNS
from loanloom.models.moments import Moments, compute_moments
from loanloom.operators.ingest import typed_records
from loanloom.operators.running import value_block, with_sums_before
from loanloom.operators.selection import has_invalid_policy
from loanloom.operators.skew import join_lookup
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint, staged


def _signed_log(field: str) -> str:
    """Return SQL for a signed log transform, so zero and negative values become outliers instead of nulls."""
    return f"signum({field}) * log1p(abs({field}))"


# Maps each field to a transform that makes it approximately normally distributed.
_FEATURE_EXPRESSIONS = {
    "funded_amt": _signed_log("funded_amt"),
    "annual_income": _signed_log("annual_income"),
    "int_rate": "double(int_rate)",
    "grade": "double(grade_rank)",
    "dti": _signed_log("dti"),
    "inquiries": _signed_log("inquiries"),
    "revolving_use": "double(revolving_use)",
}
_FEATURES = [f"x{index}" for index in range(len(_FEATURE_EXPRESSIONS))]

# Loans scoring above this are anomalies. Those found by the first fit are excluded from the refit to avoid biasing it.
ANOMALY_THRESHOLD = 4

# A feature set is eligible only if at least this many loans (or half of all loans, if fewer) have no nulls in it.
_MIN_LOANS = 100

_PRESENCE_MASK_SQL = (
    " + ".join(
        f"if({name} IS NULL, 0, {1 << index})" for index, name in enumerate(_FEATURES)
    )
    + " AS present"
)

# Added to the diagonal to keep the correlation matrix invertible when features are collinear.
_RIDGE = 1e-3


def _build_precision_table(spark: SparkSession, usual: Moments) -> DataFrame:
    """Build the inverse correlation matrix for each of the 128 feature subsets, keyed by the ``present`` bitmask."""
    num_features = len(_FEATURES)
    matrices = np.zeros((2**num_features, num_features, num_features))
    for mask, matrix in enumerate(matrices):
        feature_indices = [index for index in range(num_features) if mask >> index & 1]
        submatrix_index = np.ix_(feature_indices, feature_indices)
        matrix[submatrix_index] = np.linalg.inv(
            (usual.correlation + _RIDGE * np.eye(num_features))[submatrix_index]
        )
    return spark.createDataFrame(
        pa.table({"present": range(len(matrices)), "precision": matrices.tolist()})
    )


def _dot_product_sql(left: str, right: str) -> str:
    return " + ".join(
        f"{left}[{index}] * {right}[{index}]" for index in range(len(_FEATURES))
    )


def _with_anomaly_scores(df: DataFrame, usual: Moments) -> DataFrame:
    """Add the anomaly ``score`` and ``surprises``, each feature's absolute standardized residual given the others.

    The score is the Mahalanobis distance over a loan's non-null features, mapped to a standard normal scale by
    the Wilson-Hilferty transform so that loans with and without missing values are comparable.
    """
    z_score_exprs = (
        f"coalesce(({name} - {float(mean)!r}D) / {float(stddev) or 1.0!r}D, 0)"
        for name, mean, stddev in zip(_FEATURES, usual.means, usual.deviations)
    )
    nonconstant_mask = sum(
        1 << index for index, stddev in enumerate(usual.deviations) if stddev
    )
    dof_sql = f"greatest(bit_count(present & {nonconstant_mask}), 1)"
    return (
        df.selectExpr(
            "*", f"array({', '.join(z_score_exprs)}) AS z", _PRESENCE_MASK_SQL
        )
        .join(F.broadcast(_build_precision_table(df.sparkSession, usual)), "present")
        .selectExpr(
            "*",
            f"transform(precision, weights -> {_dot_product_sql('weights', 'z')}) AS pulls",
        )
        .selectExpr(
            *df.columns,
            f"(cbrt(({_dot_product_sql('pulls', 'z')}) / {dof_sql}) - 1 + 2 / (9 * {dof_sql})) / sqrt(2 / (9 * {dof_sql})) AS score",
            "transform(pulls, (pull, field) -> try_divide(abs(pull), sqrt(precision[field][field]))) AS surprises",
        )
    )


def _mask_sparse_fields(df: DataFrame) -> DataFrame:
    """Keep the largest feature subset with enough complete rows. Zero out the rest so they do not affect the score."""
    pattern_counts = dict(
        df.selectExpr(_PRESENCE_MASK_SQL).groupBy("present").count().collect()
    )
    complete_counts = {
        mask: sum(
            count for pattern, count in pattern_counts.items() if pattern & mask == mask
        )
        for mask in range(2 ** len(_FEATURES))
    }
    eligible_masks = (
        mask
        for mask, count in complete_counts.items()
        if count >= min(_MIN_LOANS, complete_counts[0] / 2)
    )
    best_mask = max(
        eligible_masks, key=lambda mask: (mask.bit_count(), complete_counts[mask])
    )
    return df.withColumns(
        {
            name: F.lit(0.0)
            for index, name in enumerate(_FEATURES)
            if not best_mask >> index & 1
        }
    )


def _with_score_rank(anomalies: DataFrame) -> DataFrame:
    """Add ``place``, the rank by descending score, to materialized rows. Ties are pre-aggregated and share a rank."""
    score_counts = anomalies.groupBy("score").agg(F.count("*").alias("loans"))
    ranks = with_sums_before(
        score_counts, ["loans"], order="score DESC", blocks=[value_block("-score")]
    )
    ranks = eager_checkpoint(ranks.selectExpr("score", "loans_before + 1 AS place"))
    return join_lookup(anomalies, ranks, "score", spread_by=ORIGIN_COLUMNS)


def rank_anomalies(lines: DataFrame, above: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return the records scoring above the threshold, with their rank, score, most anomalous field and field values.

    Records that fail the policy-code audit are excluded because that audit already reports them.
    """
    records = typed_records(
        lines, "loan_id", "policy_code", *_FEATURE_EXPRESSIONS
    ).where(~has_invalid_policy())
    feature_exprs = (
        f"{expr} AS {name}"
        for name, expr in zip(_FEATURES, _FEATURE_EXPRESSIONS.values())
    )
    graded_df = records.withColumn("grade_rank", grade_rank("upper(grade)"))
    features_df = staged(
        graded_df.selectExpr(
            *ORIGIN_COLUMNS, "loan_id", *_FEATURE_EXPRESSIONS, *feature_exprs
        )
    ).dropna("all", subset=_FEATURES)
    features_df = _mask_sparse_fields(features_df)
    moments = compute_moments(features_df, _FEATURES)
    if moments is None:
        scored_df = features_df.selectExpr(
            "*", "double(NULL) AS score", "array(double(NULL)) AS surprises"
        )
    else:
        inliers = _with_anomaly_scores(features_df, moments).where(
            F.col("score") <= ANOMALY_THRESHOLD
        )
        scored_df = _with_anomaly_scores(
            features_df, compute_moments(inliers, _FEATURES) or moments
        )
    most_anomalous_field = F.get(
        F.lit(list(_FEATURE_EXPRESSIONS)),
        F.expr("int(array_position(surprises, array_max(surprises))) - 1"),
    )
    report_df = scored_df.select(
        *ORIGIN_COLUMNS,
        "loan_id",
        "score",
        most_anomalous_field.alias("oddest_field"),
        *_FEATURE_EXPRESSIONS,
    )
    return _with_score_rank(staged(report_df.where(F.col("score") > above))).select(
        "place", *report_df.columns
    )


def unusual_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the loans in the exports that have an anomalous mix of amount, income, rate, grade and credit metrics."""
    return rank_anomalies(tables.loan_feed(spark, data_dir))
