"""Recover multiline loan records that are otherwise lost because the description contains a line break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.layout import ORIGIN_COLUMNS
from loanloom.operators.ingest import text_records
from loanloom.operators.running import line_block, with_maximum_before
from loanloom.operators.skew import join_lookup
from loanloom.sources import tables
from loanloom.sources.scratch import staged

RECOVERED_FIELDS = (
    "loan_id",
    "funded_amt",
    "address_state",
    "policy_code",
    "description",
)


def rejoin_broken_lines(lines: DataFrame) -> DataFrame:
    """Return each multiline record's start position, ``line_count`` and space-joined fragments as ``line``.

    A multiline record opens with a line that starts with a quote and has an odd quote count. The next line in
    the file with an odd quote count closes it, unless that line or one in between starts with a quote.
    """
    quote_flags = lines.selectExpr(
        *ORIGIN_COLUMNS,
        "line",
        """startswith(line, '"') AS starts""",
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1 AS odd""",
    )
    # Only the position of a complete quoted line is needed, so null out its text to reduce shuffle size.
    marked_lines = staged(
        quote_flags.selectExpr(
            *ORIGIN_COLUMNS,
            "starts",
            "odd",
            "if(starts AND NOT odd, NULL, line) AS line",
            "if(starts OR odd, struct(line_no, starts AND odd AS opens), NULL) AS mark",
        )
    )
    with_prev_mark = with_maximum_before(
        marked_lines, "mark", by=["file_name"], blocks=[line_block()], order="line_no"
    )
    fragments = staged(
        with_prev_mark.where("if(starts, odd, mark_before.opens)").selectExpr(
            "struct(file_name, if(starts, line_no, mark_before.line_no) AS line_no) AS opener",
            "odd AND NOT starts AS closes",
            "struct(line_no, line) AS part",
        )
    )
    # Aggregate only closed records: an unterminated one could span the rest of its file.
    closing_lines = fragments.where("closes").selectExpr(
        "opener", "closes AS is_closed"
    )
    closed_fragments = join_lookup(
        fragments, closing_lines, "opener", spread_by=["part.line_no"]
    ).where("is_closed")
    return closed_fragments.groupBy("opener.file_name", "opener.line_no").agg(
        F.expr("count(*) AS line_count"),
        F.expr("array_join(sort_array(collect_list(part)).line, ' ') AS line"),
    )


def broken_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multiline loan records in the exports with their descriptions reassembled."""
    rejoined = rejoin_broken_lines(tables.loan_feed(spark, data_dir))
    return text_records(rejoined, *RECOVERED_FIELDS).selectExpr(
        *ORIGIN_COLUMNS, "line_count", *RECOVERED_FIELDS
    )
