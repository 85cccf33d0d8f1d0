"""Expressions that clean and compare field values.

Functions in this package take a column name or any SQL expression and build their result as a single SQL
expression. Wide lines need hundreds of operations, each of which would cost a JVM call if composed from
``Column`` objects. Functions named ``*_sql`` return the SQL string so that it can be nested further.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: the space and all ASCII control characters below it.
TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))

# Matches leading or trailing whitespace on a line. The pattern starts with the whitespace character itself so
# that other characters are skipped quickly, and it only tries each run from its first character.
_TRIM_CHAR_PATTERN = r"[\x00-\x09\x0b-\x20]"
_PADDING = rf"(?s){_TRIM_CHAR_PATTERN}(?:(?<![^\n].){_TRIM_CHAR_PATTERN}*+|(?<!{_TRIM_CHAR_PATTERN}.){_TRIM_CHAR_PATTERN}*+(?![^\n]))"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _strip_quotes_and_percents_sql(text: str) -> str:
    return f"""replace(replace({text}, '"'), '%')"""


def cleaned_sql(value: str) -> str:
    """Return SQL that removes double quotes and percent signs, then trims spaces and control characters."""
    return f"btrim({_strip_quotes_and_percents_sql(value)}, '{TRIM_CHARS}')"


def cleaned_list_sql(values: str) -> str:
    """Return SQL that cleans each value in a newline-delimited string."""
    return (
        f"regexp_replace({_strip_quotes_and_percents_sql(values)}, r'{_PADDING}', '')"
    )


def comma_repaired_sql(text: str) -> str:
    """Return SQL that applies the legacy comma repair to free text.

    Replaces each comma-space pair with a pipe, then removes any comma preceded by a-z, along with that letter.
    """
    return f"if(contains({text}, ','), regexp_replace(replace({text}, ', ', '|'), '[a-z],', ''), {text})"


def equals_ignoring_case(column: str, value: str) -> Column:
    """Check whether the column equals the value after upper-casing both; returns null for null input."""
    return F.upper(column) == F.upper(F.lit(value))
