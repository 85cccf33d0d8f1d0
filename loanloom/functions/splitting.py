"""Expressions that split an export line into fields.

In CSV mode, commas delimit fields except inside quotes that open at a field's first character. A doubled
quote does not close a quoted field, but the end of the line does. Backslashes are treated as literals.

Lines never contain line feeds or carriage returns, so these serve as the internal delimiter and placeholder.
Selected fields are passed on as a single newline-delimited string, called a *list*. Repairing and cleaning it
once, rather than per field, keeps the generated code small enough for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.text import cleaned_sql, comma_repaired_sql

# Patterns for any CSV field and for a fully quoted field. Possessive quantifiers keep matching linear and
# avoid stack overflows on long fields.
_FIELD = '(?:"[^"]*+"?)*+[^,]*+'
_ENCLOSED_FIELD = r'^"((?:[^"]++|"")*+)"?\z'

# Spark's CSV parser stops at this character, and fails on a line with more columns than this.
_PARSER_LINE_END = chr(0xFFFF)
_PARSER_COLUMN_LIMIT = 20_480
_LINE_END_PLACEHOLDER = "<\r>"

# Matches a comma and a quote that would be adjacent after comma repair.
_LEGACY_SEPARATOR = '(?<![a-z]),(?:[a-z],)*+"'


def csv_parts(line: str, width: int) -> Column:
    """Parse the first ``width`` CSV fields into a struct for use with :func:`csv_list`.

    This is the fastest way to split a line, but it may drop stray quotes, so use it only for values
    that will be cleaned.
    """
    leading_fields_sql = (
        f"regexp_extract({line}, r'^(?:{_FIELD},){{0,{width - 1}}}+{_FIELD}', 0)"
    )
    sanitized_line = F.expr(
        f"""if(octet_length({line}) < {_PARSER_COLUMN_LIMIT} AND NOT contains({line}, '{_PARSER_LINE_END}'),
               {line}, replace({leading_fields_sql}, '{_PARSER_LINE_END}', '{_LINE_END_PLACEHOLDER}'))"""
    )
    schema = ", ".join(f"f{position} string" for position in range(width))
    # A line feed is a safe sentinel for both options because it never occurs in a line. By default the parser
    # would treat a quoted empty field as null and a NUL character as an escape.
    return F.from_csv(
        sanitized_line,
        schema,
        {"escape": '"', "nullValue": "\n", "charToEscapeQuoteEscaping": "\n"},
    )


def csv_list(parts: str, positions: Sequence[int], required: int) -> Column:
    """Concatenate the fields at ``positions`` into a newline-delimited string.

    Returns null unless field ``required`` has at least one character in the raw line (a quote counts).
    """
    fields = ", ".join(f"{parts}.f{position}" for position in positions)
    delimited = f"replace(array_join(array({fields}), '\n', ''), '{_LINE_END_PLACEHOLDER}', '{_PARSER_LINE_END}')"
    return F.expr(f"if({parts}.f{required} IS NULL, NULL, {delimited})")


def legacy_parts(line: str, width: int) -> Column:
    """Split a line into an array of the first ``width`` legacy fields plus the remainder, for :func:`legacy_list`.

    Legacy mode repairs a line's commas and then splits on every comma followed by a quote. The repair is
    expensive, so this finds the same delimiters in the unrepaired line, almost always without a regex,
    and defers the repair to the few selected fields.
    """
    delimited = f"""replace({line}, '","', '"\n')"""
    fully_delimited = f"""if(contains({delimited}, ',"'), regexp_replace({delimited}, r'{_LEGACY_SEPARATOR}', '\n'), {delimited})"""
    return F.expr(f"split({fully_delimited}, '\n', {width + 1})")


def legacy_list(parts: str, positions: Sequence[int], required: int) -> Column:
    """Concatenate the fields at ``positions`` into a newline-delimited string and apply comma repair.

    Returns null if all fields from ``required`` onward are empty or missing.
    """
    fields = ", ".join(f"get({parts}, {position})" for position in positions)
    delimited = comma_repaired_sql(f"array_join(array({fields}), '\n', '')")
    tail = comma_repaired_sql(
        f"array_join(slice({parts}, {required + 1}, size({parts})), '\n')"
    )
    return F.expr(f"if(replace({tail}, '\n') != '', {delimited}, NULL)")


def _verbatim_fields_sql(line: str) -> str:
    return f"regexp_extract_all(',' || {line}, r',({_FIELD})', 1)"


def verbatim_csv_fields(line: str) -> Column:
    """Split a line into an array of CSV fields, preserving quotes."""
    return F.expr(_verbatim_fields_sql(line))


def cleaned_csv_fields(line: str) -> Column:
    """Split a line into an array of cleaned CSV fields."""
    return F.expr(
        f"transform({_verbatim_fields_sql(line)}, field -> {cleaned_sql('field')})"
    )


def unquoted_csv_fields(line: str) -> Column:
    """Split a line into an array of unquoted CSV fields, with no other cleaning.

    Fully quoted fields have their outer quotes stripped and doubled quotes unescaped. Others are unchanged.
    The common case, where every field is quoted and there are no embedded quotes, needs no regex.
    """
    delimited = f"""replace('",' || {line} || ',"', '","', '\n')"""
    unquoted = f"""if(field RLIKE r'{_ENCLOSED_FIELD}',
                      replace(regexp_extract(field, r'{_ENCLOSED_FIELD}', 1), '""', '"'), field)"""
    return F.expr(
        f"""if(contains({delimited}, '"'),
               transform({_verbatim_fields_sql(line)}, field -> {unquoted}),
               split(string(substr(binary({delimited}), 2, octet_length({delimited}) - 2)), '\n'))"""
    )
