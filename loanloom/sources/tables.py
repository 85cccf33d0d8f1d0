"""Readers for the tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanloom.sources.archive import Archive
from loanloom.sources.extracts import parquet_scan
from loanloom.sources.filesystem import FileSystem

FEED_SCHEMA = "file_name string, line_no bigint, export_quarter string, line string"
DROPS_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"
QUARANTINE_SCHEMA = f"{DROPS_SCHEMA}, reason string"
FIELDS_SCHEMA = (
    "field_pos bigint, field_name string, field_kind string, is_required boolean"
)
STATES_SCHEMA = "state_code string, market string, territory string"

# Fallback for a loan's market, territory or state when the state lookup table provides none.
UNASSIGNED = "Unassigned"

# Parquet tables up to this size are broadcast to avoid a shuffle join.
SMALL_TABLE_BYTES = 1024 * 1024

# The field dictionary is embedded in query plans, so one with more entries than this is rejected.
MAX_DICTIONARY_FIELDS = 10_000


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    # loan_drops may be a landing table, which has one subfolder per delivery.
    return spark.read.schema(schema).parquet(
        table_path(data_dir, table), recursiveFileLookup=table == "loan_drops"
    )


def loan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the quarterly exports."""
    return _read_table(spark, data_dir, "loan_feed", FEED_SCHEMA)


def loan_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the files that have arrived in the watched folder."""
    return _read_table(spark, data_dir, "loan_drops", DROPS_SCHEMA)


def loan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine text fields of archived loans, using the stored schema."""
    path = table_path(data_dir, "loan_archive")
    Archive(spark, path).settle()
    return parquet_scan(spark, path)


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of states, markets and sales territories, with a broadcast hint if it is small."""
    states_df = _read_table(spark, data_dir, "state_codes", STATES_SCHEMA)
    path = table_path(data_dir, "state_codes")
    return (
        F.broadcast(states_df)
        if FileSystem(spark, path).usage(path).bytes <= SMALL_TABLE_BYTES
        else states_df
    )


def field_dictionary(spark: SparkSession, data_dir: str) -> list[Row]:
    """Return the standard record layout: each field's position, name, kind and required flag."""
    fields = _read_table(spark, data_dir, "feed_fields", FIELDS_SCHEMA).take(
        MAX_DICTIONARY_FIELDS + 1
    )
    if len(fields) > MAX_DICTIONARY_FIELDS:
        raise ValueError(
            f"the field dictionary has more than {MAX_DICTIONARY_FIELDS} entries"
        )
    return sorted(fields)
