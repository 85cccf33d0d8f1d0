"""Tests for parsing strings into typed values, with ANSI mode enabled and disabled."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest

from loanloom.functions import values
from tests import plain
from tests.support import create_df_from_columns, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def convert(spark, request):
    def apply_conversion(conversion, inputs):
        return (
            create_df_from_columns(spark, text=list(inputs))
            .select(conversion("text"))
            .toArrow()
            .column(0)
            .to_pylist()
        )

    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    ):
        yield apply_conversion


def test_parses_numbers(convert):
    cases = {
        "7": "7.00",
        ".5": "0.50",
        "5.": "5.00",
        "+1.2e4": "12000.00",
        "9975.005": "9975.01",
        "-9975.005": "-9975.01",
        "\t 12\n": "12.00",
        "9999999999999999.994": "9999999999999999.99",
        "0" * 60 + "1": "1.00",
        "0." + "4" * 60: "0.44",
        "5e-3": "0.01",
        "0e99": "0.00",
        "1e-99999999999": "0.00",
    }
    assert convert(values.number, cases) == [Decimal(value) for value in cases.values()]


def test_invalid_numbers_parse_to_null(convert):
    inputs = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "10d",
        "$5000",
        "12,000",
        "1 2",
        "１２",
        "0x10",
        "1e",
    ]
    inputs += ["1e16", "7\x7f", "9999999999999999.995", "1e99999999999", "9" * 500]
    assert convert(values.number, inputs) == [None] * len(inputs)


def test_number_parsing_matches_python_reference_for_all_short_strings(convert):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("05.e- ", repeat=length)
    ]
    expected = [plain.number(text) for text in inputs]
    assert convert(values.number, inputs) == expected
    assert convert(lambda column: values.is_valid(column, "number"), inputs) == [
        value is not None for value in expected
    ]


def test_parses_loan_terms(convert):
    cases = {" 36 months": 36, "1 months": 1, "999 months\t": 999}
    cases |= dict.fromkeys(
        [
            "",
            "36",
            "0 months",
            "036 months",
            "1000 months",
            "60 Months",
            "36  months",
            None,
        ]
    )
    assert convert(values.term_months, cases) == list(cases.values())


def test_parses_months(convert):
    cases = {
        "Mar-2021": date(2021, 3, 1),
        "Jan-1900": date(1900, 1, 1),
        "Dec-2099": date(2099, 12, 1),
    }
    cases |= dict.fromkeys(
        [
            "",
            "SEP-2021",
            "mar-2021",
            "Dec-1899",
            "Jan-2100",
            "21-Mar",
            "2022-07",
            "Mar-2021\n",
        ]
    )
    assert convert(values.month, cases) == list(cases.values())


def test_parses_dates(convert):
    cases = {"2024-02-29": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)}
    cases |= dict.fromkeys(
        [
            "",
            "2023-02-29",
            "1900-02-29",
            "2024-2-9",
            "01/15/2024",
            "2100-01-01",
            "2024-01-01T00",
        ]
    )
    assert convert(values.date, cases) == list(cases.values())


def test_maps_grades_to_ranks(convert):
    assert convert(values.grade_rank, ["A", "G", "H", "a", "", "A,B", None]) == [
        1,
        7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_day_and_interval_truncation_use_utc(convert):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert convert(values.utc_day, timestamps) == [
        date(2024, 1, 31),
        date(1969, 12, 31),
    ]
    interval_starts = convert(
        lambda column: values.interval_start(column, 10), timestamps
    )
    assert interval_starts == [
        timestamp.replace(second=50, microsecond=0) for timestamp in timestamps
    ]
