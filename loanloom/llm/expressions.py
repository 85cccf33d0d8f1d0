"""Helpers for operators implemented with native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap a ``select`` expression so the optimiser does not inline it into downstream filters and projections."""
    return F.explode(F.array(value))
