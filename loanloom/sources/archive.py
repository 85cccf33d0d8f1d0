"""The archive of all received loan records, stored as nine string columns in Snappy-compressed Parquet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from loanloom.functions.text import quoted
from loanloom.layout import NAME_ORDER, string_schema
from loanloom.sources.filesystem import VISIBLE_FILES_GLOB
from loanloom.sources.scratch import create_scratch_folder
from loanloom.sources.segments import SegmentedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the originals."""


class Archive(SegmentedTable):
    """Loan records shared by streaming and batch jobs, duplicates allowed. Any directory of such Parquet is valid."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, string_schema(NAME_ORDER))

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Archive:
        """Open an archive, raising if the path does not exist so a typo is not treated as an empty archive."""
        archive = cls(spark, path)
        if not archive.files.exists(path):
            raise FileNotFoundError(f"there is no archive at {path}")
        return archive

    @classmethod
    def copy_of(cls, loans: DataFrame) -> Archive:
        """Create a scratch archive seeded with ``loans``, for runs that must not modify the source data."""
        archive = cls(
            loans.sparkSession, create_scratch_folder(loans.sparkSession, "archive")
        )
        archive.add("opening", loans)
        return archive

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> bool:
        return compact_files(self, target_file_bytes)

    def _reader(self) -> DataFrameReader:
        """Return a reader that infers the schema from the files, since other jobs also write to the archive."""
        return self.spark.read


def compact_files(
    table: SegmentedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> bool:
    """Compact small files to roughly the target size. Return False if that would not reduce the file count.

    Large files are left untouched. Small files are coalesced without a shuffle and replaced only
    after the new files have been verified against them.
    """
    file_names = table.data_files()
    sizes = table.files.sizes(f"{table.path}/{VISIBLE_FILES_GLOB}")
    small_files = [name for name in file_names if sizes[name] < target_file_bytes / 2]
    target_file_count = max(
        1, math.ceil(sum(sizes[name] for name in small_files) / target_file_bytes)
    )
    if target_file_count >= len(small_files):
        return False
    df = table.spark.read.parquet(
        *(f"{table.path}/{name}" for name in small_files), mergeSchema=True
    )
    table.rewrite(
        small_files,
        df.coalesce(target_file_count),
        lambda compacted: _require_same_rows(df, compacted),
    )
    return True


def _require_same_rows(original: DataFrame, compacted: DataFrame) -> None:
    """Raise if columns are lost or if row counts or checksums (64-bit row hashes summed in 16-bit chunks) differ."""
    if missing_columns := set(original.columns) - set(compacted.columns):
        raise CompactionError(
            f"compaction would lose the columns {sorted(missing_columns)}"
        )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest_sql = f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in map(quoted, compacted.columns))}) AS digest"
    signed_digests = original.selectExpr("1 AS sign", digest_sql).union(
        compacted.selectExpr("-1 AS sign", digest_sql)
    )
    checksum_diffs = (
        f"sum(sign * (digest >> {shift} & 65535))" for shift in range(0, 64, 16)
    )
    if any(signed_digests.selectExpr("sum(sign)", *checksum_diffs).first()):
        raise CompactionError(
            "the compacted files differ from the old ones, which stay as they were"
        )
