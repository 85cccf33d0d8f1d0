"""Plain Parquet tables that are appended to in named segments, which makes writes idempotent.

    table/
      <segment>.part-*.parquet   data files of one increment or micro-batch
      part-*.parquet             data files appended by other jobs
      _work/
        drafts/                  staged writes that are in progress or abandoned
        pending/<segment>/       a committed write whose files are being moved into the table
        added/<segment>/         the leftover folder, kept as a marker that the segment name has been used
        superseded/<id>/         files replaced by a compaction

Any Parquet reader sees each row exactly once, given only the path. Adding a segment never lists the table. The next
operation completes any interrupted move. Nothing is deleted: ``superseded`` lists what a retention policy may drop.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.operators.merging import Merge
from loanloom.sources.extracts import COMPRESSION, LayoutError
from loanloom.sources.filesystem import VISIBLE_FILES_GLOB, FileSystem

# A merge-on-read table compacts the smaller half of its segments once it has this many.
COMPACT_AT_SEGMENTS = 32

# A row group is read by one task. With only a byte limit, a compacted file could put millions of rows in one group.
ROW_GROUP_ROWS = 250_000

# Target rows per file and maximum files per segment for a bucketed table.
KEYED_FILE_ROWS = 250_000
KEY_BUCKETS = 1 << 20
_SLICE_PATTERN = re.compile(r"\.slice-(\d+)of(\d+)\.")

# File systems cannot swap multiple files atomically. During the swap, the compaction plan is stored among the Parquet
# files under this name, so that external readers fail instead of returning incorrect results.
_COMPACTION_MARKER = "compaction-in-progress.json"


class TableVersion(NamedTuple):
    """The modification time of a table's folder and the time of the last append by a Spark job."""

    changed: int | None
    appended: int | None


class SegmentedTable:
    """An append-only table with one writer per segment name and at most one compaction at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.work = f"{self.path}/_work"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.files = FileSystem(spark, path)
        self._is_known_flat = False

    @staticmethod
    def at(spark: SparkSession, path: str) -> SegmentedTable:
        """Open the table at a path, inferring the schema from its files."""
        SegmentedTable(spark, path, StructType()).settle()
        return SegmentedTable(spark, path, spark.read.parquet(path).schema)

    def has(self, segment: str) -> bool:
        """Return whether the segment has been added, even if it has since been compacted."""
        self.settle()
        return self.files.exists(f"{self.work}/added/{segment}")

    def add(
        self, segment: str, df: DataFrame, files_by: str | None = None
    ) -> tuple[TableVersion, TableVersion] | None:
        """Append the table's columns from ``df`` as a segment, with separate files per value of column ``files_by``.

        Returns the table versions just before and after the commit, or None if the segment was already added.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", segment):
            raise ValueError(
                f"{segment!r} is no segment name: use letters and digits, joined by '-' or '_'"
            )
        if self.has(segment):
            return None
        if not self._is_known_flat:
            self.require_flat()
        staging_id = self._draft(df, files_by)
        previous_version = TableVersion(
            self.files.modified(self.path), self.files.modified(f"{self.path}/_SUCCESS")
        )
        self.files.publish(
            f"{self.work}/drafts/{staging_id}", f"{self.work}/pending/{segment}"
        )
        self._finish_adding(segment)
        return previous_version, previous_version._replace(
            changed=self.files.modified(self.path)
        )

    def data_files(self, segment: str | None = None) -> list[str]:
        """List the current data file names of the table, or of one uncompacted segment."""
        self.settle()
        self.require_flat()
        return self.files.names(
            f"{self.path}/{segment}.*"
            if segment
            else f"{self.path}/{VISIBLE_FILES_GLOB}"
        )

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        return self._reader().parquet(self.path) if self.data_files() else self.scan([])

    def scan(self, names: Iterable[str]) -> DataFrame:
        """Read the rows of the given files as stored."""
        if paths := [f"{self.path}/{name}" for name in names]:
            return self._reader().parquet(*paths, recursiveFileLookup=True)
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns)

    def rewrite(
        self,
        names: Sequence[str],
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the given files with ``df``. Concurrent readers of those files fail and must retry.

        ``verify`` receives the data read back from the staged files and can abort the swap by raising an error.
        """
        staging_id = self._draft(df)
        if verify:
            verify(self.scan([f"_work/drafts/{staging_id}"]))
        if set(names) - set(self.data_files()):
            raise RuntimeError(
                f"another compaction of {self.path} has finished meanwhile"
            )
        self.files.write_json(
            f"{self.path}/{_COMPACTION_MARKER}",
            {"draft": staging_id, "replaces": list(names)},
        )
        self.settle()

    def superseded(self) -> list[str]:
        """List the folders containing files replaced by completed compactions."""
        return [
            f"{self.work}/superseded/{name}"
            for name in self.files.names(f"{self.work}/superseded/*")
        ]

    def settle(self) -> None:
        """Roll forward any appends and compaction that were committed but not fully applied."""
        for segment in self.files.names(f"{self.work}/pending/*"):
            self._finish_adding(segment)
        if self.files.exists(f"{self.path}/{_COMPACTION_MARKER}"):
            plan = self.files.read_json(f"{self.path}/{_COMPACTION_MARKER}")
            self._move_in(
                f"{self.work}/drafts/{plan['draft']}", f"compacted-{plan['draft']}"
            )
            for name in (*plan["replaces"], _COMPACTION_MARKER):
                self.files.move(
                    f"{self.path}/{name}",
                    f"{self.work}/superseded/{plan['draft']}/{name}",
                )

    def require_flat(self) -> None:
        """Raise if the table has subfolders, which would cause readers to miss its top-level files."""
        if subfolders := self.files.subfolders(self.path):
            raise LayoutError(
                f"{self.path} has the subfolder {subfolders[0]}; append to it without partitioning"
            )
        self._is_known_flat = True

    def _finish_adding(self, segment: str) -> None:
        self._move_in(f"{self.work}/pending/{segment}", segment)
        self.files.move(
            f"{self.work}/pending/{segment}", f"{self.work}/added/{segment}"
        )

    def _move_in(self, folder: str, segment: str) -> None:
        for depth, pattern in enumerate(("part-*", "*=*/part-*"), 1):
            for file in self.files.glob(f"{folder}/{pattern}"):
                name = re.sub(
                    r"[^\w.-]", "-", ".".join([segment, *file.split("/")[-depth:]])
                )
                self.files.move(file, f"{self.path}/{name}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema)

    def _draft(self, df: DataFrame, files_by: str | None = None) -> str:
        staging_id = uuid.uuid4().hex
        partition_columns = [files_by] if files_by else []
        writer = df.selectExpr(
            *self.schema.names, *partition_columns
        ).write.partitionBy(partition_columns)
        writer = writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
        writer.parquet(f"{self.work}/drafts/{staging_id}", compression=COMPRESSION)
        return staging_id


def _group_by_segment(names: Iterable[str]) -> list[list[str]]:
    segments: dict[str, list[str]] = {}
    for name in names:
        segments.setdefault(name.partition(".")[0], []).append(name)
    return list(segments.values())


class MergeOnReadTable(SegmentedTable):
    """A keyed table whose upserts write only the incoming rows.

    ``merge`` reduces rows to one per key, for example by keeping the latest or summing them. Each
    segment holds merged rows; reads merge across segments, and compaction persists that result.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, merge: Merge
    ) -> None:
        super().__init__(spark, path, schema)
        self.merge = merge

    def read(self) -> DataFrame:
        names = self.data_files()
        return (
            self.merge(self.scan(names))
            if len(_group_by_segment(names)) > 1
            else self.scan(names)
        )

    def upsert(self, segment: str, df: DataFrame) -> None:
        """Upsert ``df`` into the table, unless the segment has already been added."""
        self.add(segment, self.merge(df))
        if len(segments := _group_by_segment(self.data_files())) >= COMPACT_AT_SEGMENTS:
            sizes = self.files.sizes(f"{self.path}/{VISIBLE_FILES_GLOB}")
            segments.sort(key=lambda names: sum(sizes[name] for name in names))
            self.compact(
                [name for names in segments[: len(segments) // 2 + 1] for name in names]
            )

    def compact(self, names: Sequence[str] | None = None) -> None:
        """Compact the given segment files (all by default) into a single segment with one row per key."""
        names = names or self.data_files()
        if len(_group_by_segment(names)) > 1:
            self.rewrite(names, self.merge(self.scan(names)))


class BucketedTable(MergeOnReadTable):
    """A merge-on-read table bucketed by key hash, with each file's bucket encoded in its name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Merge,
        key: str,
    ) -> None:
        super().__init__(spark, path, schema, merge)
        self._bucket = F.pmod(F.xxhash64(key), KEY_BUCKETS)

    def scan_for(self, increment: DataFrame) -> DataFrame:
        """Read unmerged rows, pruning files whose bucket cannot contain any key in ``increment``."""
        file_buckets = {
            name: tuple(map(int, _SLICE_PATTERN.search(name).groups()))
            for name in self.data_files()
        }
        if not file_buckets:
            return self.scan([])
        key_buckets = (
            increment.select(self._bucket).distinct().toArrow().column(0).to_numpy()
        )
        buckets_to_read = {
            count: set((key_buckets % count).tolist())
            for count in {count for _, count in file_buckets.values()}
        }
        return self.scan(
            name
            for name, (bucket, count) in file_buckets.items()
            if bucket in buckets_to_read[count]
        )

    def _draft(self, df: DataFrame, files_by: str | None = None) -> str:
        num_buckets = min(df.count() // KEYED_FILE_ROWS + 1, KEY_BUCKETS)
        bucketed_df = df.withColumn(
            "slice",
            F.concat(
                (self._bucket % num_buckets).cast("string"), F.lit(f"of{num_buckets}")
            ),
        )
        return super()._draft(bucketed_df.repartition(num_buckets, "slice"), "slice")
