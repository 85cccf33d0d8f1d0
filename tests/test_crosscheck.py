"""Compare every report that has an exact result with its reference SQL query in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import loanloom
from loanloom.catalog import REPORTS
from loanloom.crosscheck import expected_sql
from tests.support import assert_same_rows, run_reference_sql

REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if expected_sql(report)]

# Spark config overrides per dataset fixture. The edge-case dataset uses settings that must not affect any result.
DATASET_CONFS = {
    "sample_data": {},
    "awkward_data": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_data": {},
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Return an (actual, expected) future per selected case. Cases run concurrently as small tables leave cores idle."""
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in DATASET_CONFS}

    def run_case(name: str, data: str) -> tuple[pa.Table, pa.Table]:
        session = spark.newSession()
        for key, value in DATASET_CONFS[data].items():
            session.conf.set(key, value)
        return REPORTS[name](session, data_dirs[data]).toArrow(), run_reference_sql(
            REPORTS[name], data_dirs[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["name"], case["data"]): pool.submit(run_case, **case)
            for case in selected_cases
        }


def get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize("data", DATASET_CONFS)
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(runs, name, data):
    actual, expected = runs[name, data].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    assert data == "empty_data" or actual.num_rows > 0


def test_every_sql_file_has_matching_report():
    assert {
        file.stem for file in Path(loanloom.__file__).parent.glob("*/*.sql")
    } == set(REPORTS_WITH_SQL)
