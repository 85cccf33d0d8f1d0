"""Read export files as text, assign line numbers, and write them back out.

A file too large for one writer may come in parts, each named ``file_part=<number>-<file name>`` or in a folder of that
name. All readers in this module treat these parts as one logical file, ordered by part number.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.splitting import unquoted_csv_fields
from loanloom.operators.columns import compute_once
from loanloom.operators.skew import join_lookup
from loanloom.sources.filesystem import FileSystem, decode_path
from loanloom.sources.scratch import eager_checkpoint, create_scratch_folder, staged

LINES_PER_PART = 1_000_000

LISTING_TASKS_PER_CORE = 2
# Opening a text file takes about as long as parsing this many bytes.
OPEN_COST_BYTES = 128 * 1024

_PART_COLUMN = "file_part"
_PART_MARKER = f"/{_PART_COLUMN}="
_PART_DIGITS = 13
# Characters to escape in part file names. Includes the last dot, as readers infer compression from the extension.
_ESCAPE_PATTERN = r"[\x00-\x1f#%*/:?\\{\[\]]|\.(?=[^.]*$)"
_HAS_CONTENT = r"line RLIKE r'[^\x00-\x20]'"


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to handle small files with a few tasks per core, for listings and scans run within the block.

    By default, a listing launches one task per file or folder, and a scan launches one for every few files.
    """
    listing_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
    }
    previous_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            # If the override was already active, the block that set it (possibly in another thread) restores it.
            if value != str(overrides[key]):
                spark.conf.set(key, value)


def _part_folder() -> Column:
    """Extract the ``file_part`` value from the file path, or null if the file is not part of a larger one."""
    path = F.col("_metadata.file_path")
    return F.when(
        path.contains(_PART_MARKER),
        F.substring_index(F.substring_index(path, _PART_MARKER, -1), "/", 1),
    )


def source_file_name() -> Column:
    """Return a row's source ``file_name``. Part names are decoded twice because Spark escapes partition folders."""
    logical_name = decode_path(
        decode_path(F.substr(_part_folder(), F.lit(_PART_DIGITS + 2)))
    )
    return F.coalesce(logical_name, decode_path("_metadata.file_name")).alias(
        "file_name"
    )


def as_lines(text_df: DataFrame) -> DataFrame:
    """Project a text source to ``file_name``, ``split``, ``arrived_at`` and ``line``.

    A split is the byte range of a file read by one task. The file's modification time is used as its arrival time.
    """
    base_path_expr = (
        f"substring_index(_metadata.file_path, '{_PART_MARKER}', 1) AS home"
    )
    return text_df.select(
        source_file_name(),
        F.expr(
            f"struct({base_path_expr}, _metadata.file_path AS path, _metadata.file_block_start AS start) AS split"
        ),
        F.expr("_metadata.file_modification_time AS arrived_at"),
        F.expr("value AS line"),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files under a path into the ``as_lines`` schema."""
    with many_files_per_task(spark):
        return as_lines(spark.read.text(path, recursiveFileLookup=True))


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line`` for every physical line of the files under a path."""
    return scan_lines(spark, path).select("file_name", "line")


def with_split_positions(lines: DataFrame) -> DataFrame:
    """Add a position column, ``place``, that is consecutive within each split. Apply directly after the scan."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def number_lines(indexed_df: DataFrame) -> DataFrame:
    """Replace ``split`` and ``place`` with a 1-based ``line_no`` within each file.

    The first pass counts the lines in each split. The second offsets each line's position in its split by the line
    count of the preceding splits, so no text is shuffled and large files are still read in parallel. Both passes
    must see the same ``place`` values, as they do in a materialized table or a micro-batch.
    """
    preceding_splits = (
        Window.partitionBy("split.home", "file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0))
    offsets_df = (
        indexed_df.groupBy("split", "file_name")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("lines"))
        .select(
            "split", (preceding_line_count + 1 - F.col("first_place")).alias("shift")
        )
    )
    joined_df = join_lookup(
        indexed_df, eager_checkpoint(offsets_df), "split", spread_by=["place"]
    )
    return joined_df.selectExpr(
        "file_name",
        "place + shift AS line_no",
        "* EXCEPT (file_name, split, place, shift)",
    )


def drop_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text file drops as ``file_name``, ``line_no``, ``arrived_at`` and ``line``."""
    # Materialize first, because file splits can change between scans as executors are added or removed.
    return number_lines(staged(with_split_positions(scan_lines(spark, path))))


def export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as ``file_name``, ``line_no`` and ``line``."""
    return drop_lines(spark, path).drop("arrived_at")


def csv_scan_raw(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Read raw CSV files into string columns ``_c0``, ``_c1`` and so on, treating headers and footers as data.

    Blank lines are skipped and empty cells are null. Rows are padded or truncated to ``width`` columns, which
    defaults to the first line's field count. Spark's CSV reader is avoided because it alters the malformed cells
    this function is meant to expose: those with a stray or unclosed quote.
    """
    lines = text_scan(spark, path).where(_HAS_CONTENT)
    fields_df = compute_once(lines, {"fields": unquoted_csv_fields("line")})
    if width is None:
        first_row = fields_df.select(F.size("fields")).first()
        width = first_row[0] if first_row else 0
    cells_df = fields_df.selectExpr(
        "transform(fields, field -> nullif(field, '')) AS cells"
    )
    return cells_df.selectExpr(
        *(f"get(cells, {index}) AS _c{index}" for index in range(width))
    )


def as_text_files(lines: DataFrame, folder: str | None = None) -> str:
    """Write only the ``line`` column as text, without a shuffle, and return the output path.

    The output is a new subfolder of ``folder``, or of a scratch folder by default.
    """
    path = f"{folder or create_scratch_folder(lines.sparkSession, 'export')}/text"
    lines.select("line").write.text(path)
    return path


def _partition_by_file_part(lines: DataFrame) -> DataFrame:
    """Assign each line to a file part and repartition by that part."""
    part_number_expr = (
        f"lpad(string(greatest(line_no, 0) DIV {LINES_PER_PART}), {_PART_DIGITS}, '0')"
    )
    return lines.withColumn(
        _PART_COLUMN, F.expr(f"{part_number_expr} || '-' || file_name")
    ).repartition(_PART_COLUMN)


def restore_files(lines: DataFrame, folder: str, folders_by: Sequence[str] = ()) -> str:
    """Reconstruct the source files, in parts, in a new subfolder and return its path.

    Columns in ``folders_by`` partition the output into ``<column>=<value>`` folders and must be constant per file.
    """
    partition_columns = [*folders_by, _PART_COLUMN]
    sorted_df = (
        _partition_by_file_part(lines)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line")
    )
    sorted_df.write.partitionBy(partition_columns).option("maxRecordsPerFile", 0).text(
        f"{folder}/files"
    )
    return f"{folder}/files"


def restore_deliveries(lines: DataFrame, manifest_df: DataFrame, folder: str) -> str:
    """Restore files and their modification times into ``delivery=<number>`` folders, and return the parent path.

    ``manifest_df`` is a materialized table of each ``file_name`` to restore, its ``delivery`` and its ``modified`` time
    in milliseconds. Tasks can set the times only on a mounted file system; others need one driver call per part.
    """
    spark = lines.sparkSession
    fs = FileSystem(lines.sparkSession, folder)
    delivery_lines = join_lookup(
        lines.select("file_name", "line_no", "line"),
        manifest_df,
        "file_name",
        spread_by=["line_no"],
    )
    delivery_lines = delivery_lines.where("delivery IS NOT NULL")
    if local_path := fs.mounted_path(folder):
        _write_dated_parts(delivery_lines, f"{local_path}/files")
        return f"{folder}/files"

    output_path = restore_files(delivery_lines, folder, folders_by=["delivery"])
    parts_df = spark.read.format("binaryFile").load(
        output_path, recursiveFileLookup=True
    )
    parts_df = parts_df.select(
        source_file_name(), decode_path("_metadata.file_path").alias("path")
    )
    for path, mtime_ms in staged(
        parts_df.join(manifest_df, "file_name").select("path", "modified"), folder
    ).toLocalIterator():
        fs.set_modified(path, mtime_ms)
    return output_path


def _write_dated_parts(lines: DataFrame, root: str) -> None:
    """Write each part as a plain file. Spark's writer adds a folder and a checksum, and may run ``chmod`` on each."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (delivery, part, mtime_ms), part_rows in groupby(rows, lambda row: row[:3]):
            folder = f"{root}/delivery={delivery}"
            name = re.sub(_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", part)
            os.makedirs(folder, exist_ok=True)
            # Readers skip the hidden staging file, and task retries write the same file to the same final path.
            staging_path = f"{folder}/.draft-{uuid.uuid4().hex}"
            with open(staging_path, "wb") as file:
                file.writelines(row[3] for row in part_rows)
            os.utime(staging_path, ns=(mtime_ms * 1_000_000,) * 2)
            os.replace(staging_path, f"{folder}/{_PART_COLUMN}={name}")
        yield from ()

    content = (
        F.concat(F.coalesce("line", F.lit("")), F.lit("\n"))
        .cast("binary")
        .alias("content")
    )
    sorted_df = _partition_by_file_part(lines).sortWithinPartitions(
        _PART_COLUMN, "line_no"
    )
    write_df = sorted_df.select(
        "delivery", _PART_COLUMN, "modified", content
    ).mapInArrow(write_partition, "nothing int")
    write_df.write.format("noop").mode("append").save()
