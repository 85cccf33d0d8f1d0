"""Report queries that run each corpus operator on a data directory with production parameters."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import corpus
from loanloom.llm.batches import as_binary, flatten_lists
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.identifiers import IDENTIFIER_KINDS
from loanloom.llm.jaccard import cluster_near_duplicates
from loanloom.llm.language import identify_languages, train_language_model
from loanloom.llm.line_dedup import dedup_lines
from loanloom.llm.pieces import PieceCodec
from loanloom.llm.quality import evaluate_quality
from loanloom.llm.sanitising import sanitise
from loanloom.llm.tasks import map_values, make_struct_array
from loanloom.llm.token_counts import count_tokens, load_piece_scores
from loanloom.llm.token_files import read_token_files, write_token_files
from loanloom.llm.warc import read_warc, write_warc
from loanloom.sources.scratch import create_scratch_folder

END_ID = 2

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"

# DuckDB reference queries that define the expected output of two reports. Written for clarity, not speed.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 3, 0)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT
        page_id,
        strlen(payload) AS payload_bytes,
        sha256(payload) AS payload_digest,
        if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        corpus.read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def _round_trip_digests(trips: pa.StructArray) -> pa.StructArray:
    def compute_digests(values: pa.Array) -> list[str]:
        return [
            hashlib.sha256(value).hexdigest()
            for value in values.cast(pa.binary()).to_pylist()
        ]

    ids, offsets = flatten_lists(trips.field("ids"))
    return make_struct_array(
        n_tokens=np.diff(offsets),
        ids_sha256=compute_digests(as_binary(ids.astype("<u4"), offsets)),
        decoded_sha256=compute_digests(trips.field("decoded")),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    round_trip = PieceCodec(
        spark, corpus.tokenizer_file(corpus.PIECE_MODEL)
    ).round_trip("text")
    digests = map_values(
        round_trip,
        _round_trip_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    return (
        corpus.read_documents(spark, data_dir)
        .select("doc_id", digests.alias("digests"))
        .select("doc_id", "digests.*")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = corpus.read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.where(f"NOT ({_IS_HELD_OUT})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def packed_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files and return each document's offset, length and a checksum of the ids read back."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        corpus.read_documents(spark, data_dir),
        folder,
        corpus.tokenizer_file(corpus.BYTE_TOKENIZER),
        END_ID,
    )
    records = read_token_files(spark, folder, as_bytes=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII identifiers, the terms that could reveal them, and a digest of the sanitised text."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    identifiers = f"filter(spans, span -> span.kind IN {IDENTIFIER_KINDS})"
    return sanitise(corpus.read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in IDENTIFIER_KINDS
        ),
        f"sha2({format_spans(identifiers)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "sha2(coalesce(text, ''), 256) AS sanitised_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        corpus.read_documents(spark, data_dir), corpus.read_benchmark(spark, data_dir)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with payload deduplication and read back each page's record."""
    folder = create_scratch_folder(spark, "archives")
    write_warc(corpus.read_pages(spark, data_dir), folder)
    records = read_warc(spark, folder, with_payload=False)
    digest = F.substring_index("payload_digest", ":", -1)
    return records.select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and its cohort's outlier check."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(corpus.read_documents(spark, data_dir)).select(
        "doc_id", *counts, "base_failed", "kept", "distance"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line or differ from it by only one word."""
    return dedup_lines(corpus.read_documents(spark, data_dir))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most probable SentencePiece segmentation."""
    return count_tokens(
        corpus.read_documents(spark, data_dir),
        load_piece_scores(corpus.tokenizer_file(corpus.PIECE_MODEL)),
    )
