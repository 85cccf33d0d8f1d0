"""Split a table of raw input lines into incremental batches by arrival time."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.running import line_block, with_sums_before
from loanloom.operators.skew import join_lookup
from loanloom.sources.scratch import eager_checkpoint

DEFAULT_INCREMENTS = 3


def with_batch_numbers(lines: DataFrame, batch_bytes: int) -> DataFrame:
    """Add a ``batch`` number in arrival order, with about ``batch_bytes`` of text per batch. Files may span batches."""
    lines_with_block = lines.selectExpr(
        "*", f"struct(arrived_at, file_name, {line_block()} AS number) AS block"
    )
    block_sizes = lines_with_block.groupBy("block").agg(
        F.expr("sum(octet_length(line) + 1) AS bytes")
    )
    block_offsets = with_sums_before(
        block_sizes,
        ["bytes"],
        order="block",
        blocks=["floor(unix_seconds(block.arrived_at) / 3600)"],
    )
    batches = eager_checkpoint(
        block_offsets.selectExpr("block", f"bytes_before DIV {batch_bytes} AS batch")
    )
    return join_lookup(lines_with_block, batches, "block", spread_by=["line_no"]).drop(
        "block"
    )


def arrival_range_filters(
    lines: DataFrame, num_increments: int = DEFAULT_INCREMENTS
) -> list[Column]:
    """Return filters that split the lines into ``num_increments`` equal-width ``arrived_at`` ranges, earliest first."""
    if num_increments < 1:
        raise ValueError("there must be at least one increment")
    min_micros, max_micros = lines.selectExpr(
        "unix_micros(min(arrived_at))", "unix_micros(max(arrived_at))"
    ).first()
    if min_micros is None:
        return []
    boundaries = sorted(
        {
            min_micros + (max_micros + 1 - min_micros) * index // num_increments
            for index in range(num_increments + 1)
        }
    )
    return [
        F.expr(
            f"arrived_at >= timestamp_micros({start}) AND arrived_at < timestamp_micros({end})"
        )
        for start, end in pairwise(boundaries)
    ]


def split_by_arrival(
    lines: DataFrame, num_increments: int = DEFAULT_INCREMENTS
) -> list[DataFrame]:
    """Return one DataFrame per arrival range. With range filters, a table sorted by arrival is read once in total."""
    return [
        lines.where(range_filter)
        for range_filter in arrival_range_filters(lines, num_increments)
    ]
