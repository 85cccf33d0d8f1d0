"""Linear regression of interest rate on loan and borrower features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import grade_rank
from loanloom.models.moments import Moments, compute_moments
from loanloom.operators.columns import cast_columns
from loanloom.sources import tables

FEATURES = ("grade_rank", "term_months", "log_loan_amt", "log_income", "rents")

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11

_RESULT_SCHEMA = pa.schema(
    [
        ("feature", pa.string()),
        ("coefficient", pa.float64()),
        ("row_count", pa.int64()),
        ("rmse", pa.float64()),
    ]
)


def _solve_least_squares(moments: Moments) -> list[tuple]:
    """Regress the last column on the others. Return one row per coefficient, or none if there is no unique solution."""
    correlation = moments.correlation
    stddevs = moments.deviations
    if np.linalg.eigvalsh(correlation[:-1, :-1])[0] < _COLLINEARITY_TOLERANCE:
        return []
    standardized_slopes = np.linalg.solve(correlation[:-1, :-1], correlation[:-1, -1])
    slopes = standardized_slopes * stddevs[-1] / stddevs[:-1]
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    rmse = stddevs[-1] * np.sqrt(
        max(0.0, 1 - standardized_slopes @ correlation[:-1, -1])
    )
    return [
        (name, value, moments.count, rmse)
        for name, value in zip(("intercept", *FEATURES), (intercept, *slopes))
    ]


def fit_rates(loans: DataFrame) -> DataFrame:
    """Fit an OLS model of rate on grade, term, amount, income and renter status, returning one row per coefficient.

    Spark aggregates the loans into a 6x6 covariance matrix in one pass, from which the fit is solved in closed form.
    """
    typed_df = cast_columns(
        loans.selectExpr(
            "grade", "term", "int_rate", "loan_amt", "annual_income", "home_ownership"
        )
    )
    # ln() returns null for non-positive amounts, which excludes those rows from the fit.
    features_df = typed_df.select(
        grade_rank("grade").alias("grade_rank"),
        F.expr("term AS term_months"),
        F.expr("ln(loan_amt) AS log_loan_amt"),
        F.expr("ln(annual_income) AS log_income"),
        F.expr("int(home_ownership <=> 'RENT') AS rents"),
        F.expr("double(int_rate) AS rate"),
    )
    moments = compute_moments(features_df, [*FEATURES, "rate"])
    results = [
        dict(zip(_RESULT_SCHEMA.names, row))
        for row in (_solve_least_squares(moments) if moments else [])
    ]
    return loans.sparkSession.createDataFrame(
        pa.Table.from_pylist(results, _RESULT_SCHEMA)
    )


def rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear interest rate model on the loan archive."""
    return fit_rates(tables.loan_archive(spark, data_dir))
