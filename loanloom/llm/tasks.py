"""Helpers for running this package's vectorised code and file I/O inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.batches import text_slices
from loanloom.sources.filesystem import FileSystem
from loanloom.sources.scratch import create_scratch_folder

_shipped: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors, once per application, so they do not need it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'library')}/loanloom-{uuid.uuid4().hex}.zip"
    filesystem = FileSystem(spark, path)
    filesystem.write_bytes(path, buffer.getvalue())
    context.addPyFile(filesystem.qualified(path))
    _shipped.add(context)


def _with_memory_release(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused Arrow memory that an idle worker would otherwise retain."""
    yield from results
    pa.default_memory_pool().release_unused()


def _apply_arrow_udf(column: Column, func: Callable, result_type: str) -> Column:
    ship_library(SparkSession.active())
    return F.arrow_udf(func, result_type)(column)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of a text column, after replacing nulls with "" and invalid UTF-8 with U+FFFD."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_release(
            func(texts) for batch in batches for texts in text_slices(batch)
        )

    column = F.col(text) if isinstance(text, str) else text
    return _apply_arrow_udf(
        F.make_valid_utf8(column.cast("string")), apply_to_slices, result_type
    )


def map_values(
    column: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to batches of a column. Spark runs nested calls, including ``map_texts``, in one worker."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(batch) for batch in batches)

    return _apply_arrow_udf(column, apply_to_batches, result_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: _with_memory_release(func(batches)), schema)


def make_struct_array(**fields: object) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open an absolute path or shared-storage URI for random-access reads."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def published_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites its own earlier output."""
    filesystem, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, resolved_path)
