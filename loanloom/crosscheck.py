"""Independent DuckDB reference queries that define the expected report results.

Each report with an exact expected result has a ``.sql`` file of the same name next to its module. The queries
are written for clarity, not speed, and share no code with the Spark jobs. They read the five source tables
by name, along with the parsed versions defined in ``parsed_tables.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_WHITESPACE_PATTERN = r"[\x00-\x20]"

# Macros used by the queries, with "@" as the argument placeholder. They are expanded at load time so that
# each query runs standalone on any connection.
_SQL_MACROS = {
    "cleaned": rf"""regexp_replace(regexp_replace(@, '["%]', '', 'g'), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')""",
    "as_number": rf"""CASE WHEN regexp_full_match(@, '{_WHITESPACE_PATTERN}*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{_WHITESPACE_PATTERN}*')
        THEN try_cast(regexp_replace(@, '{_WHITESPACE_PATTERN}', '', 'g') AS DECIMAL(18, 2)) END""",
    "as_term": rf"try_cast(regexp_extract(@, '^{_WHITESPACE_PATTERN}*([1-9]\d?\d?) months{_WHITESPACE_PATTERN}*$', 1) AS INTEGER)",
    "as_month": r"CASE WHEN regexp_full_match(@, '[A-Z][a-z]{2}-(19|20)\d\d') THEN try_strptime(@, '%b-%Y')::DATE END",
    "as_date": r"CASE WHEN regexp_full_match(@, '(19|20)\d\d-\d\d-\d\d') THEN try_cast(@ AS DATE) END",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([^()]+)\)")


def expected_sql(report: Callable) -> str | None:
    """Return a self-contained query for a report's expected rows, or None if it has no reference query."""
    sql_path = Path(inspect.getfile(report)).with_name(f"{report.__name__}.sql")
    if not sql_path.exists():
        return None
    parsed_tables_sql = Path(__file__).with_name("parsed_tables.sql").read_text()
    query = f"{parsed_tables_sql}SELECT * FROM (\n{sql_path.read_text()})"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: f"({_SQL_MACROS[match[1]].replace('@', match[2])})", query
    )
