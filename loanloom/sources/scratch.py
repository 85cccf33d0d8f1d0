"""Intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        local_temp_dir = f"file://{tempfile.gettempdir()}"
        root = FileSystem(spark, local_temp_dir).make_temporary_folder(
            local_temp_dir, "loanloom"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    root = shared_root(spark)
    return FileSystem(spark, root).make_temporary_folder(root, label)


def passing_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a scratch folder scoped to a ``with`` block, for large copies that no result depends on."""
    root = shared_root(spark)
    return FileSystem(spark, root).passing_folder(root, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several outputs are written from it. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Faster than ``staged`` for aggregated results."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def staged(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is far cheaper to read than a checkpoint for loan-level results.

    The table lasts as long as the scratch ``folder``; by default, until the application exits.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'staged')}/rows-{uuid.uuid4().hex}"
    with freeing_shuffles(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
