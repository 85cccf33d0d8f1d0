"""Directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Excludes hidden names (leading "_" or "."), which file readers skip.
VISIBLE_FILES_GLOB = "[^_.]*"


def decode_path(encoded_path: str | Column) -> Column:
    """Decode a URI-encoded path or path component from a file source's ``_metadata``."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class FileSystem:
    """A wrapper around the Hadoop file system for a path, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which resolves the same way in every process."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the storage is only accessible through Hadoop."""
        uri = self._hadoop.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def modified(self, path: str) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path does not exist."""
        return (
            self._hadoop.getFileStatus(self._path(path)).getModificationTime()
            if self.exists(path)
            else None
        )

    def set_modified(self, path: str, mtime_ms: int) -> None:
        self._hadoop.setTimes(self._path(path), mtime_ms, -1)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching paths, fetched as a single string to avoid one JVM call per path."""
        if not (statuses := self._hadoop.globStatus(self._path(pattern))):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of the paths that match a pattern."""
        return [path.rpartition("/")[2] for path in self.glob(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each matching file, keyed by file name."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or ()
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def subfolders(self, path: str) -> list[str]:
        """Return the names of visible subfolders that contain at least one visible entry."""
        return sorted(
            {
                child.split("/")[-2]
                for child in self.glob(
                    f"{path}/{VISIBLE_FILES_GLOB}/{VISIBLE_FILES_GLOB}"
                )
            }
        )

    def usage(self, path: str) -> StorageUsage:
        """Return the file count and total size of a file or folder tree."""
        summary = self._hadoop.getContentSummary(self._path(path))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._hadoop.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def passing_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a temporary folder that is deleted when the block exits."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            self._hadoop.delete(self._path(path), True)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or folder to its final path, which must not already exist."""
        if self.exists(path) or not self._rename(staging_path, path):
            raise FileExistsError(f"could not publish {staging_path} as {path}")

    def move(self, source: str, target: str) -> None:
        """Rename like ``publish``, but tolerate another process making the same move earlier or concurrently."""
        try:
            self.publish(source, target)
        except (FileExistsError, Py4JJavaError):
            if self.exists(source) or not self.exists(target):
                raise

    def _rename(self, source: str, target: str) -> bool:
        self.make_folder(target.rpartition("/")[0])
        return self._hadoop.rename(self._path(source), self._path(target))

    def read_json(self, path: str) -> Any:
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        self.write_bytes(path, json.dumps(value).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file atomically."""
        staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(staging_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_path, path)
