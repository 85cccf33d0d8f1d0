"""Readers and writers for the CSV and Parquet extracts delivered to downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import NAME_ORDER, string_schema
from loanloom.sources.filesystem import VISIBLE_FILES_GLOB, FileSystem

COMPRESSION = "snappy"

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": False,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class LayoutError(ValueError):
    """Raised when a directory layout would cause the Parquet reader to silently skip data."""


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a directory with headerless CSV. Nulls and empty strings are both written as empty fields."""
    df.write.csv(path, mode="overwrite", emptyValue="", **_CSV_DIALECT)


def csv_extract_scan(
    spark: SparkSession, path: str, columns: Sequence[str] = NAME_ORDER
) -> DataFrame:
    """Read an extract written by :func:`csv_sink` as string columns. Empty fields are read as null."""
    # With the default value of this option, the reader drops NUL characters.
    reader = spark.read.option("charToEscapeQuoteEscaping", '"')
    return reader.csv(
        path, schema=string_schema(columns), multiLine=True, **_CSV_DIALECT
    )


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet path with its stored schema. A directory must contain only files or only partitions."""
    fs = FileSystem(spark, path)
    subfolders = fs.subfolders(path) if fs.exists(path) else []
    if subfolders and [name for name in subfolders if "=" in name] != fs.names(
        f"{path}/{VISIBLE_FILES_GLOB}"
    ):
        raise LayoutError(
            f"{path} cannot be read whole: beside {subfolders[0]} it must hold nothing but partitions"
        )
    return spark.read.parquet(path)


def parquet_sink_overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a directory, including all existing partitions, with Snappy-compressed Parquet."""
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        list(partition_by)
    )
    writer.parquet(path, mode="overwrite", compression=COMPRESSION)


def parquet_sink_append(df: DataFrame, path: str) -> None:
    """Append rows to a directory of Snappy-compressed Parquet without deduplicating."""
    df.write.parquet(path, mode="append", compression=COMPRESSION)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite only the partitions present in ``df``, with one file each. Intended for small Parquet tables."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    writer = (
        df.repartition(parallelism, column)
        .write.option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
    )
    writer.parquet(path, mode="overwrite", compression=COMPRESSION)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and return it read back from storage."""
    parquet_sink_overwrite(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
