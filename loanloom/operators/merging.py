"""Merge functions that reduce rows to one per key, with the same result in one pass or incrementally.

Both use partial aggregation: each task reduces its own rows first, so skewed keys are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.values import total

Merge = Callable[[DataFrame], DataFrame]


def max_by_key(keys: Sequence[str], order_by: Sequence[str]) -> Merge:
    """Build a merge that keeps the row with the greatest ``order_by`` values per key. Nulls sort lowest."""

    def merge(df: DataFrame) -> DataFrame:
        other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
        max_df = df.groupBy(*keys).agg(
            F.expr(f"max(struct({', '.join([*order_by, *other_columns])})) AS winner")
        )
        return max_df.selectExpr(
            *(name if name in keys else f"winner.{name}" for name in df.columns)
        )

    return merge


def sum_by_key(keys: Sequence[str], maxima: Sequence[str] = ()) -> Merge:
    """Build a merge that sums counts and amounts per key and takes the maximum of the ``maxima`` columns."""

    def aggregate_column(name: str, dtype: str) -> Column:
        if name in maxima:
            return F.max(name)
        return total(name) if dtype.startswith("decimal") else F.sum(name)

    def merge(df: DataFrame) -> DataFrame:
        aggregates = (
            aggregate_column(name, dtype).alias(name)
            for name, dtype in df.dtypes
            if name not in keys
        )
        return df.groupBy(*keys).agg(*aggregates)

    return merge
