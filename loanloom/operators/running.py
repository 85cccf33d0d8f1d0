"""Running sums and maxima that scale to skewed groups.

A plain window sorts each group in a single task, which does not work when one state, file or loan holds a
large share of the rows. Here each group is split into *blocks* of consecutive rows. One window runs within
each block in parallel, a second runs over one summary row per block, and the results are combined.

Groups, blocks and sort orders are given as SQL. Groups and blocks must not be null, and blocks must follow the
sort order: rows in a lower block sort first, and tied rows share a block. The input is read twice, so
materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINES_PER_BLOCK = 65_536
_BLOCKS_PER_LOG_UNIT = 256


def line_block() -> str:
    """Return SQL that buckets ``line_no`` into blocks of at most ``LINES_PER_BLOCK`` lines of a file."""
    return f"line_no DIV {LINES_PER_BLOCK}"


def value_block(value: str) -> str:
    """Return SQL that buckets a number of unknown range into 0.4%-wide blocks; fewer than 19,000 cover all amounts."""
    return f"floor(signum({value}) * log1p(abs({value})) * {_BLOCKS_PER_LOG_UNIT})"


class _BlockWindows:
    """A DataFrame with block columns, plus the window specs within a block and across a group's blocks."""

    def __init__(
        self, df: DataFrame, by: Sequence[str], blocks: Sequence[str], order: str
    ) -> None:
        self.names = [f"_block{index}" for index in range(len(blocks))]
        self.keys = [*by, *self.names]
        self.rows = df.selectExpr(
            "*", *(f"{block} AS {name}" for block, name in zip(blocks, self.names))
        )
        self.within = f"PARTITION BY {', '.join(self.keys)} ORDER BY {order}"
        self.across = (
            f"PARTITION BY {', '.join(by)} " if by else ""
        ) + f"ORDER BY {', '.join(self.names)}"


_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PEERS_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"


def with_sums_before(
    df: DataFrame,
    measures: Sequence[str],
    *,
    order: str,
    blocks: Sequence[str],
    by: Sequence[str] = (),
    ties: bool = False,
) -> DataFrame:
    """Add ``<measure>_before``, the sum of the group's preceding rows, and ``<measure>_overall``, the group total.

    Nulls are ignored, and an empty sum is 0. Set ``ties`` if the sort order is not unique: tied rows then get
    the same sum, covering only the rows strictly before them.
    """
    windows = _BlockWindows(df, by, blocks, order)

    def window_sum_sql(measure: str, window: str, frame: str) -> str:
        return f"coalesce(sum({measure}) OVER ({window} {frame}), 0)"

    def block_prefix_sum_sql(measure: str) -> str:
        if ties:
            return f"{window_sum_sql(measure, windows.within, _CUMULATIVE_RANGE_FRAME)} - {window_sum_sql(measure, windows.within, _PEERS_FRAME)}"
        return window_sum_sql(measure, windows.within, _PRECEDING_FRAME)

    summaries = windows.rows.groupBy(*windows.keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )
    if len(blocks) > 1:
        # Nested blocks may produce too many summary rows for one window, so sum those recursively in blocks.
        levels = {name: f"_level{len(blocks)}{name}" for name in windows.names}
        *outer, inner = levels.values()
        summaries = with_sums_before(
            summaries.withColumnsRenamed(levels),
            measures,
            order=inner,
            blocks=outer,
            by=by,
        )
        summaries = summaries.withColumnsRenamed(
            {level: name for name, level in levels.items()}
        ).drop(*measures)
    else:
        summaries = summaries.selectExpr(
            *windows.keys,
            *(
                f"{window_sum_sql(name, windows.across, _PRECEDING_FRAME)} AS {name}_before"
                for name in measures
            ),
            *(
                f"{window_sum_sql(name, windows.across, _UNBOUNDED_FRAME)} AS {name}_overall"
                for name in measures
            ),
        )
    running_sums = {
        f"{name}_before": F.expr(f"{name}_before + {block_prefix_sum_sql(name)}")
        for name in measures
    }
    return (
        windows.rows.join(summaries, windows.keys)
        .withColumns(running_sums)
        .drop(*windows.names)
    )


def with_maximum_before(
    df: DataFrame,
    column: str,
    *,
    order: str,
    blocks: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the maximum over the group's preceding rows, or null if there are none.

    The sort order must be unique within each block.
    """
    output_column = f"{column}_before"
    windows = _BlockWindows(df, by, blocks, order)
    summaries = (
        windows.rows.groupBy(*windows.keys)
        .agg(F.expr(f"max({column}) AS {column}"))
        .selectExpr(
            *windows.keys,
            f"max({column}) OVER ({windows.across} {_PRECEDING_FRAME}) AS {output_column}",
        )
        .where(f"{output_column} IS NOT NULL")
    )
    running_max = F.expr(
        f"greatest({output_column}, max({column}) OVER ({windows.within} {_PRECEDING_FRAME}))"
    )
    return (
        windows.rows.join(summaries, windows.keys, "left")
        .withColumn(output_column, running_max)
        .drop(*windows.names)
    )
