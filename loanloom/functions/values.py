"""Strict parsing of string fields into numbers, terms, months and dates.

Invalid input returns null. No value raises an error, whether or not the session is in ANSI
mode, and no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.layout import GRADES

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"

_PADDING = r"[\x00-\x20]*+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_YEAR = r"(?:19|20)\d\d"
_MONTH_NAMES = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def number(text: str) -> Column:
    """Parse a decimal number, rounded to two places and with a magnitude below 10^16.

    Accepts ASCII digits with an optional sign, decimal point and exponent. A value with an exponent is
    range-checked as a double first, because decimal arithmetic would expand something like
    ``1e-999999999`` digit by digit.
    """
    return F.expr(rf"""CASE
            WHEN {text} RLIKE r'^{_PADDING}{_DECIMAL}{_PADDING}\z' THEN try_cast({text} AS {AMOUNT})
            WHEN {text} RLIKE r'^{_PADDING}{_DECIMAL}[eE][+-]?\d++{_PADDING}\z' THEN CASE
                WHEN abs(try_cast({text} AS double)) < 1e-3 THEN CAST(0 AS {AMOUNT})
                WHEN abs(try_cast({text} AS double)) < 1e17 THEN try_cast({text} AS {AMOUNT})
            END
        END""")


def term_months(text: str) -> Column:
    """Parse a loan term such as ``36 months`` into a number of months from 1 to 999."""
    pattern = rf"^{_PADDING}([1-9]\d{{0,2}}) months{_PADDING}\z"
    return F.expr(f"try_cast(regexp_extract({text}, r'{pattern}', 1) AS int)")


def month(text: str) -> Column:
    """Parse a month such as ``Mar-2021`` into its first day, for the years 1900 to 2099."""
    return F.expr(
        rf"""CASE WHEN {text} RLIKE r'^(?:{_MONTH_NAMES})-{_YEAR}\z' THEN make_date(
            int(substr({text}, 5)), find_in_set(left({text}, 3), '{_MONTH_NAMES.replace("|", ",")}'), 1
        ) END"""
    )


def date(text: str) -> Column:
    """Parse a valid calendar date such as ``2024-02-09``, for the years 1900 to 2099."""
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'^{_YEAR}-\d\d-\d\d\z' THEN try_cast({text} AS date) END"
    )


def is_valid(text: str, field_type: str) -> Column:
    """Check that the text parses as a ``number``, ``term``, ``month`` or ``date``. Other types always pass."""
    if field_type == "number":
        # Fast path: most numbers are small plain decimals, which can be validated without a cast.
        return F.expr(rf"{text} RLIKE r'^\d{{1,15}}+(?:\.\d++)?\z'") | F.isnotnull(
            number(text)
        )
    parser = {"term": term_months, "month": month, "date": date}.get(field_type)
    return F.isnotnull(parser(text)) if parser else F.lit(True)


def grade_rank(text: str) -> Column:
    """Map grades A to G to ranks 1 to 7, and anything else to null."""
    return F.expr(f"nullif(find_in_set({text}, '{','.join(GRADES)}'), 0)")


def months_between_dates(start: str, end: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def interval_start(timestamp: str, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    micros = f"unix_micros({timestamp})"
    return F.expr(
        f"timestamp_micros({micros} - pmod({micros}, {interval_seconds * 1_000_000}L))"
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def total(amount: str | Column) -> Column:
    """Aggregate amounts or partial totals into an exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def total_or_zero(amount: str | Column) -> Column:
    """Aggregate like :func:`total`, but return 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")
