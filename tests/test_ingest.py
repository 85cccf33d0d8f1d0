"""Tests for parsing raw lines into records. The malformed lines are synthetic test data."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from loanloom.layout import DECLARED_ORDER, NAME_ORDER, parse_layout, string_schema
from loanloom.operators import ingest
from loanloom.operators.columns import apply_schema
from loanloom.operators.ingest import Reading
from loanloom.plans.listings import select_fields
from tests import plain
from tests.datasets import FOOTER, HEADER, DEFAULT_RECORD, loan_line
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    create_feed_df,
    collect_sorted_rows,
)

SHIFTED_FIELDS = {
    "home_ownership": "F11",
    "annual_income": "RENT",
    "address_state": "F22",
    "policy_code": "F50",
}
MERGED_FIELDS = {
    "funded_amt": "9975,",
    "term": "7.35",
    "int_rate": "309.60",
    "grade": "F9",
    "home_ownership": "55000",
    "annual_income": "F14",
    "address_state": "F24",
    "policy_code": "F52",
}

# (line, legacy result, CSV result). A result is a rejection reason or the fields that differ from DEFAULT_RECORD.
EDGE_CASES = [
    (loan_line(), {}, {}),
    (loan_line(60), {}, {}),
    (loan_line(emp_title="Director, Sales"), {}, {}),
    (loan_line(emp_title="manager,"), {}, {}),
    (loan_line(emp_title="RN,"), SHIFTED_FIELDS, {}),
    (loan_line(emp_title="back\\"), {}, {}),
    (
        loan_line(home_ownership="own,joint"),
        {"home_ownership": "owjoint"},
        {"home_ownership": "own,joint"},
    ),
    (
        loan_line(home_ownership="OWN, JOINT"),
        {"home_ownership": "OWN|JOINT"},
        {"home_ownership": "OWN, JOINT"},
    ),
    (
        loan_line(home_ownership="50%OWN"),
        {"home_ownership": "50OWN"},
        {"home_ownership": "50OWN"},
    ),
    (loan_line(grade="\tB "), {"grade": "B"}, {"grade": "B"}),
    (loan_line(funded_amt=""), {"funded_amt": ""}, {"funded_amt": ""}),
    (loan_line(description='say "hi" ' * 20_000), {}, {}),
    (loan_line() + ',""' * 30_000, {}, {}),
    (loan_line().replace('"9975"', ""), "short", {"funded_amt": ""}),
    (loan_line().replace('"F4"', ""), "short", {}),
    (loan_line(60).replace('"F4"', ""), MERGED_FIELDS, {}),
    (loan_line().replace('"', ""), "short", {}),
    (loan_line(policy_code=""), {"policy_code": ""}, {"policy_code": ""}),
    (loan_line(51) + ",", "short", "short"),
    (loan_line(51) + ',"', "short", {"policy_code": ""}),
    (loan_line(30), "short", "short"),
    (" ", "short", "short"),
    ("Quarterly extract", "short", "short"),
    (loan_line(emp_title="member_id clerk"), "header", "header"),
    (HEADER, "header", "header"),
    (FOOTER, "footer", "footer"),
    ("", "empty", "empty"),
]


@pytest.mark.parametrize("reading, column", [(Reading.LEGACY, 1), (Reading.CSV, 2)])
def test_parse_lines_handles_edge_cases(spark, reading, column):
    parsed_df = ingest.parse_lines(
        create_feed_df(spark, [case[0] for case in EDGE_CASES]), reading=reading
    )
    actual = [
        row.reason
        or {name: row[name] for name in NAME_ORDER if row[name] != DEFAULT_RECORD[name]}
        for row in parsed_df.orderBy("line_no").collect()
    ]
    assert actual == [case[column] for case in EDGE_CASES]


@pytest.mark.parametrize("reading", list(Reading))
def test_every_line_is_accepted_or_rejected(spark, reading):
    lines_df = create_feed_df(spark, [case[0] for case in EDGE_CASES])
    valid_df = ingest.records(lines_df, reading=reading).select("line_no")
    rejected_df = ingest.rejected(ingest.parse_lines(lines_df, {}, reading)).select(
        "line_no"
    )
    assert collect_sorted_rows(valid_df.union(rejected_df)) == collect_sorted_rows(
        lines_df.select("line_no")
    )


@pytest.mark.parametrize("reading", list(Reading))
def test_chained_steps_match_full_ingest(spark, reading):
    lines_df = create_feed_df(spark, [case[0] for case in EDGE_CASES])
    fields_df = ingest.extract_fields(
        ingest.drop_noise_lines(lines_df), reading=reading
    )
    stepwise_df = ingest.drop_incomplete(
        ingest.clean_fields(fields_df, DECLARED_ORDER)
    ).select(*NAME_ORDER)
    loans_df = ingest.loan_records(lines_df, reading)
    assert loans_df.schema == string_schema(NAME_ORDER)
    assert collect_sorted_rows(stepwise_df) == collect_sorted_rows(loans_df)


@pytest.mark.parametrize("reading", list(Reading))
@pytest.mark.parametrize(
    "alphabet, longest", [('",a ', 7), ('",A\t%\\#\0' + chr(0xFFFF) + chr(0xFEFF), 4)]
)
def test_field_splitting_matches_python_reference_for_all_short_prefixes_and_suffixes(
    spark, reading, alphabet, longest
):
    affixes = [
        "".join(chars)
        for length in range(longest + 1)
        for chars in product(alphabet, repeat=length)
    ]
    lines = ['"1",' * 50 + suffix for suffix in affixes] + [
        prefix + ',"1"' * 52 for prefix in affixes
    ]
    positions = [0, 1, 2, 49, 50, 51, 52, 53]
    parsed_rows = (
        ingest.with_fields(
            create_df_from_columns(spark, line=lines), positions, reading
        )
        .toArrow()
        .to_pylist()
    )

    def get_expected_fields(line):
        fields = plain.record(line, reading.value)
        return fields and [
            fields[position] if position < len(fields) else "" for position in positions
        ]

    assert [
        row for row in parsed_rows if row["fields"] != get_expected_fields(row["line"])
    ] == []


_safe_text_strategy = st.text(
    st.characters(codec="utf-8", exclude_characters=",\r\n"), max_size=12
)
_safe_loan_strategy = st.fixed_dictionaries(
    dict.fromkeys(["grade", "emp_title", "policy_code"], _safe_text_strategy)
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(_safe_loan_strategy, min_size=30))
def test_parse_modes_agree_on_quoted_values_without_commas(spark, loans):
    lines_df = create_feed_df(spark, [loan_line(**overrides) for overrides in loans])
    assert_same_rows(
        ingest.loan_records(lines_df, Reading.LEGACY),
        ingest.loan_records(lines_df, Reading.CSV),
    )


def test_comma_repair_is_single_pass(spark):
    repaired_df = ingest.repair_commas(
        create_df_from_columns(spark, line=["a, b", "own,joint", "RN,", "ab,,", "é,"])
    )
    assert [row.line for row in repaired_df.collect()] == [
        "a|b",
        "owjoint",
        "RN,",
        "a,",
        "é,",
    ]


def test_drop_noise_lines_accepts_custom_markers(spark):
    lines_df = create_df_from_columns(spark, line=["", None, "Notes offered", HEADER])
    assert [
        row.line
        for row in ingest.drop_noise_lines(lines_df, {"banner": "Notes"}).collect()
    ] == [HEADER]


def test_strict_mode_error_identifies_short_line(spark):
    assert (
        len(
            ingest.parse_lines(
                create_feed_df(spark, [FOOTER, "", loan_line()]), strict=True
            ).collect()
        )
        == 3
    )
    with pytest.raises(
        SparkRuntimeException, match="short line at export.csv:2: cut off"
    ):
        ingest.parse_lines(
            create_feed_df(spark, [loan_line(), "cut off"]), strict=True
        ).collect()


def test_layout_supports_arbitrary_column_names_and_optional_fields(spark):
    lines_df = create_feed_df(
        spark, [loan_line(), loan_line(56, loan_id=""), loan_line(56, extra_52=" ")]
    )
    selected_df = select_fields(lines_df, " line , a.b `c`,fields", [0, 52, 0])
    assert selected_df.columns == ["line", "a.b `c`", "fields"]
    assert collect_sorted_rows(selected_df) == [
        ("", "F52", ""),
        ("1001", None, "1001"),
        ("1001", None, "1001"),
    ]


@pytest.mark.parametrize(
    "names, positions",
    [("a, a", [0, 1]), ("a, A", [0, 1]), ("a, b", [0]), ("a,", [0, 1]), ("a", [-1])],
)
def test_parse_layout_rejects_invalid_layouts(names, positions):
    with pytest.raises(ValueError):
        parse_layout(names, positions)


def test_apply_schema_trims_names_and_casts_to_nullable_strings(spark):
    input_df = spark.range(1).selectExpr("id", "'x' AS letter")
    result_df = apply_schema(input_df, " loanAmt ,grade")
    assert result_df.schema == string_schema(["loanAmt", "grade"])
    assert collect_sorted_rows(result_df) == [("0", "x")]
    with pytest.raises(ValueError):
        apply_schema(input_df, "only_one")
