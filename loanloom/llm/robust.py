"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame functions.

Estimates are initialised from medians and quartiles, then refined by the concentration steps (C-steps) of Rousseeuw
and Van Driessen (1999): select the fraction of rows closest to the estimate and refit on them. Each step is one
partial aggregation into distance bins, so no task sorts or collects a whole group, regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.skew import join_lookup
from loanloom.sources.scratch import staged

_BINS_PER_FLOOR = 8
_NORMAL_QUARTILE_RANGE = 1.349
_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975

# Stop iterating when no group's log determinant decreases by at least this much.
_TOLERANCE = 0.02
_MAX_STEPS = 30


def chi_square_cdf(x: float, dof: int) -> float:
    shape, half_x = dof / 2, x / 2
    log_terms = (
        (shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1)
        for k in range(int(x) + 100)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustEstimator:
    """MCD estimator for rows with the columns ``point``, ``cohort`` (the group key) and features ``x0``, ``x1``, etc.

    ``min_stddevs`` holds each feature's minimum standard deviation. Their squares are added to the covariance
    diagonal to keep the matrix invertible when most rows tie. An estimate consists of the centre ``c<i>`` and the
    Cholesky factor ``l<i>_<j>`` of the covariance matrix.
    """

    def __init__(self, min_stddevs: Sequence[float], support: float) -> None:
        self._floors = min_stddevs
        self._support = support
        self._axes = range(len(min_stddevs))
        self._pairs = [(i, j) for j, i in combinations_with_replacement(self._axes, 2)]

    def with_distance(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Join each point to its cohort's estimate and add the squared Mahalanobis ``distance``."""
        joined = join_lookup(
            points,
            estimates,
            "cohort",
            spread_by=["point"],
            row_bytes=8 * len(estimates.columns),
        )
        substitution_terms = [
            "".join(f" - l{i}_{j} * z{j}" for j in range(i)) for i in self._axes
        ]
        whitened = [
            f"(x{i} - c{i}{substitution_terms[i]}) / l{i}_{i} AS z{i}"
            for i in self._axes
        ]
        return joined.selectExpr(
            "*",
            *whitened,
            f"{' + '.join(f'z{i} * z{i}' for i in self._axes)} AS distance",
        )

    def _factored(self, moments: DataFrame) -> DataFrame:
        """Replace the covariance columns ``s<i>_<j>`` with their Cholesky factor and ``log_determinant``."""
        cholesky_exprs = []
        for i, j in self._pairs:
            residual = f"s{i}_{j}{''.join(f' - l{i}_{k} * l{j}_{k}' for k in range(j))}"
            min_var = f"{self._floors[i] ** 2}D"
            entry = (
                f"sqrt(greatest({residual} + {min_var}, {min_var}))"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            cholesky_exprs.append(f"{entry} AS l{i}_{j}")
        log_determinant = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        factored = moments.selectExpr(
            "*", *cholesky_exprs, f"{log_determinant} AS log_determinant"
        )
        return factored.drop(*(f"s{i}_{j}" for i, j in self._pairs))

    def _start(self, points: DataFrame, min_points: int) -> DataFrame:
        """Initialise estimates from histogram medians and quartiles.

        Bin widths are a fraction of each feature's minimum standard deviation.
        """
        bin_widths = [min_stddev / _BINS_PER_FLOOR for min_stddev in self._floors]
        binned = F.array(
            *(
                F.round(F.col(f"x{i}") / bin_widths[i]) * bin_widths[i]
                for i in self._axes
            )
        )
        histograms = (
            points.select("cohort", F.posexplode(binned))
            .groupBy("cohort", "pos", "col")
            .count()
        )
        quartiles = [
            f"percentile(col, array(0.25, 0.5, 0.75), count) FILTER (WHERE pos = {i})"
            for i in self._axes
        ]
        stats = histograms.groupBy("cohort").agg(
            F.expr("sum(count) FILTER (WHERE pos = 0) AS size"),
            *(F.expr(f"{quartiles[i]} AS q{i}") for i in self._axes),
        )
        variances = [
            f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_QUARTILE_RANGE}D, 2)"
            for i in self._axes
        ]
        cov = [
            f"{variances[i] if i == j else '0D'} AS s{i}_{j}" for i, j in self._pairs
        ]
        centres = [f"q{i}[1] AS c{i}" for i in self._axes]
        return self._factored(
            stats.where(F.col("size") >= min_points).selectExpr(
                "cohort", *centres, *cov
            )
        )

    def _step(
        self,
        points: DataFrame,
        estimates: DataFrame,
        bin_expr: str,
        weight: str,
        fraction: float,
    ) -> DataFrame:
        """Refit from weighted distance bins, correcting for truncation to ``fraction`` of a normal distribution."""
        products = {f"m{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}
        terms = {"n": "1D"} | {f"m{i}": f"x{i}" for i in self._axes} | products
        sums = (
            self.with_distance(points, estimates)
            .where("log_determinant IS NOT NULL")
            .groupBy(
                "cohort",
                F.col("log_determinant").alias("before"),
                F.expr(bin_expr).alias("ring"),
            )
            .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
            .withColumn("weight", F.expr(weight))
            .where("weight > 0")
            .groupBy("cohort", "before")
            .agg(*(F.expr(f"sum(weight * {name}) AS {name}") for name in terms))
        )
        dof = len(self._axes)
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dof), dof + 2
        )
        cov = [
            f"{consistency_factor}D * (m{i}_{j} - m{i} * m{j} / n) / n AS s{i}_{j}"
            for i, j in self._pairs
        ]
        return self._factored(
            sums.selectExpr(
                "cohort", "before", *(f"m{i} / n AS c{i}" for i in self._axes), *cov
            )
        )

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step. The bin at the support cutoff gets a fractional weight so tied points are treated equally."""
        n_support = f"{self._support}D * sum(n) OVER (PARTITION BY cohort)"
        n_closer = "sum(n) OVER (PARTITION BY cohort ORDER BY ring) - n"
        bin_expr = f"floor(log1p(distance) * {_BINS_PER_LOG_UNIT})"
        return self._step(
            points,
            estimates,
            bin_expr,
            f"least(1D, ({n_support} - ({n_closer})) / n)",
            self._support,
        )

    def fit(self, points: DataFrame, min_points: int, scratch_dir: str) -> DataFrame:
        """Fit a reweighted estimate for each cohort with at least ``min_points`` rows in the staged ``points``."""
        estimates = staged(self._start(points, min_points), scratch_dir)
        for step in range(_MAX_STEPS):
            estimates = staged(self._concentrated(points, estimates), scratch_dir)
            if (
                step
                and not estimates.where(
                    f"before - log_determinant >= {_TOLERANCE}"
                ).count()
            ):
                break
        is_inlier = f"distance <= {chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))}D"
        return self._step(
            points, estimates, is_inlier, "double(ring)", _REWEIGHTING_QUANTILE
        )
