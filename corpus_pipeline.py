"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve their
input schema, including any extra columns, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm import corpus
from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.jaccard import drop_near_duplicates
from loanloom.llm.language import drop_unidentified, train_language_model
from loanloom.llm.line_dedup import drop_repeated_lines
from loanloom.llm.pieces import encode_documents
from loanloom.sources.scratch import passing_folder, staged


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents; drop null texts and those that clearly match no language."""
    return drop_unidentified(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and drop documents left empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, and decode them as a round-trip check."""
    return encode_documents(docs, corpus.tokenizer_file(corpus.PIECE_MODEL))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is staged as Parquet until the next is written."""
    docs = corpus.read_documents(spark, sf_dir)
    *filters, (_, encode) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in filters:
            with cleanup_stack.pop_all():
                docs = staged(
                    stage(spark, docs, sf_dir),
                    cleanup_stack.enter_context(passing_folder(spark, name)),
                )
        return staged(encode(spark, docs, sf_dir))
