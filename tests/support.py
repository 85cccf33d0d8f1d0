"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.catalog import Report
from loanloom.crosscheck import expected_sql
from tests import datasets

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(datasets.arrow_table(table_name, rows))


def create_feed_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_table_df(spark, "loan_feed", datasets.feed_rows(lines))


def create_df_from_columns(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def _sort_key(row: Sequence) -> list:
    """Return a sort key with non-float values first, so floating-point error does not determine row order."""
    exact_keys = [
        (value is not None, value) if not isinstance(value, float) else (False, None)
        for value in row
    ]
    return exact_keys + [value if isinstance(value, float) else 0.0 for value in row]


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = (
        tuple(
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in row
        )
        for row in result
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that both inputs hold the same multiset of rows, comparing floats approximately and the rest exactly."""
    expected_approx = [
        tuple(
            (
                pytest.approx(cell, rel=1e-9, abs=1e-11)
                if isinstance(cell, float)
                else cell
            )
            for cell in row
        )
        for row in collect_sorted_rows(expected)
    ]
    assert collect_sorted_rows(actual) == expected_approx


def run_reference_sql(report: Report, data_dir: str) -> pa.Table:
    """Run a report's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in datasets.SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(expected_sql(report)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
