"""Helpers for reading corpus tables, locating tokenizer files and creating output directories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.filesystem import FileSystem
from loanloom.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def make_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its URI. If it already contains files, raise instead of clearing it."""
    fs = FileSystem(spark, output_dir)
    if fs.exists(output_dir) and fs.usage(output_dir).files:
        raise FileExistsError(f"{output_dir} is not empty")
    fs.make_folder(output_dir)
    return fs.qualified(output_dir)
