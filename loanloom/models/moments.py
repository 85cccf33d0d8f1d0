"""Column means and covariances, the sufficient statistics for a linear model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Moments:
    """The row count, column means and population covariance matrix."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """The standard deviations; exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix; entries involving a constant column are 0."""
        scale = np.where(self.deviations > 0, self.deviations, 1.0)
        return self.covariance / np.outer(scale, scale)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over rows with no missing ``columns`` in one aggregation, or return None if there are none.

    Values are shifted by a reference row before summing. This avoids catastrophic cancellation and makes
    the sums for a constant column exactly 0.
    """
    complete_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    ).dropna()
    reference_row = complete_df.first()
    if reference_row is None:
        return None
    row_indices, col_indices = np.triu_indices(len(columns))
    shifted_df = complete_df.selectExpr(
        *(f"{name} - {reference_row[name]!r}D AS {name}" for name in columns)
    )
    count, sums, product_sums = shifted_df.selectExpr(
        "count(*)",
        f"array({', '.join(f'sum({name})' for name in columns)})",
        f"array({', '.join(f'sum({columns[i]} * {columns[j]})' for i, j in zip(row_indices, col_indices))})",
    ).first()
    shifted_means = np.array(sums) / count
    mean_products = np.zeros((len(columns), len(columns)))
    mean_products[row_indices, col_indices] = mean_products[
        col_indices, row_indices
    ] = (np.array(product_sums) / count)
    return Moments(
        count,
        np.array(reference_row) + shifted_means,
        mean_products - np.outer(shifted_means, shifted_means),
    )
