"""Tests for physical plan properties that matter for performance at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from loanloom.catalog import REPORTS
from loanloom.operators import totals
from loanloom.sources import tables
from tests.support import get_physical_plan, settings

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


def operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("loan_records_legacy", 0),
        ("loan_records_csv", 0),
        ("audit_policy_codes", 0),
        ("state_loans_sql", 0),
        ("parse_mode_diff", 0),
        ("implied_rates", 0),
        ("preview_records", 0),
        ("funded_total_state", 1),
        ("footer_reconciliation", 1),
        ("top_loans_per_state", 1),
        ("field_profile", 2),
        ("vintage_loss_curves", 2),
        ("realized_yield", 2),
    ],
)
@pytest.mark.parametrize("data", ["sample_data", "large_sample_data"])
def test_lines_are_parsed_once_in_compiled_jvm_code(
    spark, request, data, name, shuffles
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), redirect_stdout(
        io.StringIO()
    ) as codegen_output:
        report_df = REPORTS[name](spark, request.getfixturevalue(data))
        plan = get_physical_plan(report_df)
        report_df.explain("codegen")
    assert plan.count("loan_feed.parquet") == 1
    assert plan.count("from_csv(") <= 1 and plan.count(", 53)") <= 1
    assert operators(plan, "Exchange") == shuffles
    assert not re.search("Python|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())))
        < JIT_LIMIT
    )


def test_state_total_uses_column_pruning_and_predicate_pushdown(spark, sample_data):
    plan = get_physical_plan(
        totals.funded_total_state(tables.loan_archive(spark, sample_data))
    )
    assert "EqualTo(address_state,IL)" in plan
    assert "ReadSchema: struct<address_state:string,funded_amt:string>" in plan
    assert "partial_sum" in plan


def test_top_loans_applies_window_group_limit_before_shuffle(spark, sample_data):
    assert "row_number(), 10, Partial" in get_physical_plan(
        REPORTS["top_loans_per_state"](spark, sample_data)
    )
