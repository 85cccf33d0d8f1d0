"""Redact personal data, and the terms that could disclose it, based on information content.

Uses the disclosure measure from Sanchez and Batet, "C-sanitized" (2016). With probabilities estimated from corpus-wide
document frequencies, a term ``t`` discloses the fraction ``PMI(e, t) / IC(e) = 1 - log p(e | t) / log p(e)`` of the
information content of a protected entity ``e``. In documents that mention the entity, a term above the disclosure
threshold is generalised to its stem (a fixed-length prefix), or removed if the stem also exceeds the threshold.

Only term hashes, term counts and texts that mention an entity are shuffled. All other texts avoid the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    SplitTexts,
    code_points,
    hash_strings,
    row_indices,
    split_words,
    text_slices,
)
from loanloom.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalise_entity,
    find_identifiers,
)
from loanloom.llm.tasks import map_batches, map_texts
from loanloom.operators.skew import HOT_KEYS, join_groups
from loanloom.sources.scratch import passing_folder, staged

GENERALISED = "generalised"
REMOVED = "removed"
PROTECTED = "protected"

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’¿¡"
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_KEYS = pa.list_(pa.int64())
_MENTIONS_TYPE = (
    "terms array<long>, contexts array<struct<entity: long, low: long, high: long>>"
)
_CONTEXT = pa.struct({"entity": pa.int64(), "low": pa.int64(), "high": pa.int64()})
_MENTIONS = pa.struct({"terms": _KEYS, "contexts": pa.list_(_CONTEXT)})


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which entities are protected and how much a term may disclose.

    Identifiers are always protected, as are matches of the ``protected`` pattern, such as names. A term co-occurs
    with an entity if both appear in the same document, at any distance. The terms within ``reach`` words of a mention
    form its context window, which is only used to distinguish duplicates from independent evidence.

    Every entity is scored. If all its mentions in the documents shared with a term have the same context, the
    co-occurrence may be a coincidence in one text or its duplicates. In that case ``p(e | t)`` is smoothed towards
    ``p(e)`` with weight ``one_off_discount``. Set it to 0 to disable smoothing.
    """

    max_disclosure: float = 0.8
    one_off_discount: float = 0.75
    reach: int = 20
    stem_length: int = 3
    protected: str | None = None

    def spans(self, text: str) -> list[Span]:
        matches = re.finditer(self.protected, text) if self.protected else ()
        return find_identifiers(text) + [
            Span(PROTECTED, *match.span()) for match in matches if match[0]
        ]


class _Terms(NamedTuple):
    """Words normalised to terms by lowercasing and trimming punctuation. Key 0 marks a word that becomes empty."""

    words: SplitTexts
    keys: np.ndarray
    stem_keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, policy: RedactionPolicy) -> _Terms:
        words = split_words(texts)
        terms = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
        stems = pc.utf8_slice_codeunits(
            terms, 0, policy.stem_length
        ).dictionary_encode()
        is_term = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)
        stem_keys = ~hash_strings(stems.dictionary).take(stems.indices.to_numpy())
        return cls(
            words,
            hash_strings(terms).view(np.int64) * is_term,
            stem_keys.view(np.int64) * is_term,
        )


class _Document(NamedTuple):
    """A text, its protected spans, and the offsets and keys of the terms outside them (row 0: terms, row 1: stems)."""

    text: str
    spans: list[Span]
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def _parse_documents(texts: pa.Array, policy: RedactionPolicy) -> Iterator[_Document]:
    words, keys, stem_keys = _Terms.of(texts, policy)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    trim_starts = (
        lengths - pc.utf8_length(pc.utf8_ltrim(words.distinct, _PUNCTUATION)).to_numpy()
    )
    trim_ends = pc.utf8_length(pc.utf8_rtrim(words.distinct, _PUNCTUATION)).to_numpy()
    chars, offsets = code_points(texts)
    in_word = (chars != ord(" ")) & ((chars < ord("\t")) | (chars > ord("\r")))
    for text, (start, end), (word_start, word_end) in zip(
        texts.to_pylist(), pairwise(offsets), pairwise(words.bounds)
    ):
        spans = policy.spans(text)
        codes = words.codes[word_start:word_end]
        word_offsets = np.flatnonzero(
            np.diff(in_word[start:end].view(np.int8), prepend=0) > 0
        )
        starts = word_offsets + trim_starts[codes]
        ends = word_offsets + trim_ends[codes]
        covered = np.zeros(len(text) + 1, np.int32)
        for span in spans:
            covered[span.start + 1 : span.end + 1] = 1
        covered = covered.cumsum()
        mask = (keys[codes] != 0) & (covered[starts] == covered[ends])
        yield _Document(
            text,
            spans,
            starts[mask],
            ends[mask],
            np.stack((keys[codes[mask]], stem_keys[codes[mask]])),
        )


def _contains_entity(policy: RedactionPolicy) -> Column:
    def has_entity(texts: pa.Array) -> pa.Array:
        mask = pc.match_substring_regex(
            texts, "" if policy.protected else PREFILTER_PATTERN
        ).to_numpy(zero_copy_only=False)
        mask[mask] = [
            bool(policy.spans(text)) for text in texts.filter(mask).to_pylist()
        ]
        return pa.array(mask)

    return map_texts("text", has_entity, "boolean")


def _extract_mentions(policy: RedactionPolicy) -> Column:
    """Extract each text's distinct ``terms`` and the ``contexts`` of the entities it mentions.

    ``low`` and ``high`` are the minimum and maximum hash of an entity's context windows, and differ if any two do.
    """

    def hash64(data: bytes | np.ndarray) -> int:
        return xxhash.xxh3_64_intdigest(data) - (1 << 63)

    def extract_from_document(document: _Document) -> dict:
        context_hashes: dict[str, list[int]] = {}
        for span in document.spans:
            position = np.searchsorted(document.starts, span.start)
            window = document.keys[
                :, max(0, position - policy.reach) : position + policy.reach
            ]
            context_hashes.setdefault(normalise_entity(document.text, span), []).append(
                hash64(np.unique(window))
            )
        contexts = [
            (hash64(entity.encode()), min(hashes), max(hashes))
            for entity, hashes in context_hashes.items()
        ]
        return {"terms": np.unique(document.keys), "contexts": contexts}

    def extract_from_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_from_document, _parse_documents(texts, policy)), _MENTIONS
        )

    return map_texts("text", extract_from_batch, _MENTIONS_TYPE)


def _count_document_frequencies(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the corpus-wide document frequency (``term_docs``) of each ``term``, including stems."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts for batch in batches for texts in text_slices(batch["text"])
        ):
            words, *key_arrays = _Terms.of(texts, policy)
            rows = row_indices(words.bounds)
            for keys in key_arrays:
                terms, term_indices = np.unique(keys, return_inverse=True)
                pairs = np.sort(term_indices.take(words.codes) << 32 | rows)
                distinct_pairs = pairs[np.diff(pairs, prepend=-1) != 0]
                yield pa.record_batch(
                    {"term": terms, "docs": np.bincount(distinct_pairs >> 32)}
                )

    counts = map_batches(docs.select("text"), count_terms, "term long, docs long")
    return counts.groupBy("term").agg(F.sum("docs").alias("term_docs"))


def _find_cooccurrences(
    docs: DataFrame, mentions: DataFrame, policy: RedactionPolicy, scratch: str
) -> DataFrame:
    """Return one row per document, ``entity`` and co-occurring ``term`` that is rare enough to disclose the entity.

    The threshold is exceeded when ``p(e | t) > p(e) ** (1 - max_disclosure)``. Since ``p(e | t)`` is at most
    ``entity_docs / term_docs``, pruning terms found in more than ``most_docs`` documents does not change the result.
    """
    contexts = mentions.select("text_hash", F.inline("contexts"))
    entity_counts = staged(
        contexts.groupBy("entity").agg(F.count("*").alias("entity_docs")), scratch
    )
    doc_entities = staged(
        join_groups(
            contexts.distinct(),
            entity_counts,
            ["entity"],
            "entity_docs",
            spread_by=["text_hash"],
        )
        # Add 1 to the document count so an entity mentioned in every document has non-zero information content.
        .withColumn("prior", F.col("entity_docs") / (docs.count() + 1)).withColumn(
            "most_docs",
            F.ceil(F.col("entity_docs") / F.pow("prior", 1 - policy.max_disclosure)),
        ),
        scratch,
    )
    is_rare = F.col("term_docs") <= F.col("most_docs")
    doc_freqs = staged(_count_document_frequencies(docs, policy), scratch)
    # The most frequent terms make up most of each text, so filter them before shuffling by term.
    hot_terms = (
        doc_freqs.orderBy(F.desc("term_docs"), "term")
        .limit(HOT_KEYS)
        .withColumnRenamed("term", "common")
    )
    terms = (
        mentions.join(
            doc_entities.groupBy("text_hash").agg(
                F.max("most_docs").alias("most_docs")
            ),
            "text_hash",
        )
        .select("text_hash", "most_docs", F.explode("terms").alias("term"))
        .join(
            F.broadcast(hot_terms),
            (F.col("term") == F.col("common")) & ~is_rare,
            "left_anti",
        )
    )
    rare_terms = (
        join_groups(terms, doc_freqs, ["term"], "term_docs", spread_by=["text_hash"])
        .where(is_rare)
        .drop("most_docs")
    )
    return (
        rare_terms.join(doc_entities, "text_hash")
        .where(is_rare)
        .drop("entity_docs", "most_docs")
    )


def _find_disclosing_terms(
    cooccurrences: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``entity``, ``term`` and ``shared_docs`` for pairs that exceed the policy's disclosure threshold."""
    pairs = cooccurrences.groupBy("entity", "prior", "term", "term_docs").agg(
        F.count("*").alias("shared_docs"), F.expr("min(low) = max(high) AS is_one_off")
    )
    discount = F.when(F.col("is_one_off"), policy.one_off_discount).otherwise(0.0)
    posterior = (1 - discount) * F.col("shared_docs") / F.col(
        "term_docs"
    ) + discount * F.col("prior")
    disclosure = 1 - F.ln(posterior) / F.ln("prior")
    return pairs.where(disclosure > policy.max_disclosure).select(
        "entity", "term", "shared_docs"
    )


def _collect_disclosures_by_text(
    cooccurrences: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    """Collect, per ``text_hash``, the ``disclosing`` terms for the entities that the text mentions."""
    matches = join_groups(
        cooccurrences,
        disclosing_terms,
        ["entity", "term"],
        "shared_docs",
        spread_by=["text_hash"],
    )
    return matches.groupBy("text_hash").agg(F.collect_set("term").alias("disclosing"))


def _redact_document(
    document: _Document, disclosing_keys: list[int] | None, policy: RedactionPolicy
) -> tuple[list[Span], str]:
    """Return all redacted spans and the redacted text. Overlapping spans share a single replacement."""
    term_discloses, stem_discloses = np.isin(
        document.keys, np.array(disclosing_keys or (), np.int64)
    )
    can_generalise = ~stem_discloses & (
        document.ends - document.starts > policy.stem_length
    )
    spans = list(document.spans)
    for kind, mask in (
        (GENERALISED, term_discloses & can_generalise),
        (REMOVED, term_discloses & ~can_generalise),
    ):
        spans += [
            Span(kind, *offsets)
            for offsets in zip(
                document.starts[mask].tolist(), document.ends[mask].tolist()
            )
        ]

    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            stem = document.text[start : start + policy.stem_length]
            parts += [
                document.text[cursor:start],
                f"{stem}*" if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return spans, "".join(parts) + document.text[cursor:]


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``doc_id``, the redacted ``spans`` (kind, start and end in code points) and the sanitised ``text``.

    Spans are ordered by kind (email, ip, card, phone, protected, generalised, removed) and then by start. Null texts
    and texts that mention no entity are unchanged, and no text is truncated. Every input row, including duplicates
    and rows with a null id, produces one output row and counts as a document. Empty input returns no rows. Other
    columns are ignored.
    """

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in text_slices(batch["text"]):
                rows = batch[offset : offset + len(texts)]
                documents = zip(
                    _parse_documents(texts, policy), rows["disclosing"].to_pylist()
                )
                spans, redacted_texts = zip(
                    *(_redact_document(*pair, policy) for pair in documents)
                )
                columns = [
                    pa.concat_arrays([rows["doc_id"]]),
                    pa.array(spans, _SPANS),
                    pa.array(redacted_texts, pa.string()),
                ]
                yield pa.record_batch(columns, ["doc_id", "spans", "text"])
                offset += len(texts)

    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    docs_with_entities = staged(
        docs.where(_contains_entity(policy)).withColumn(
            "text_hash", F.xxhash64("doc_id", "text")
        )
    )
    with passing_folder(docs.sparkSession, "sanitising") as scratch:
        extracted = docs_with_entities.select(
            "text_hash", _extract_mentions(policy).alias("found")
        )
        mentions = staged(extracted.select("text_hash", "found.*"), scratch)
        cooccurrences = staged(
            _find_cooccurrences(docs, mentions, policy, scratch), scratch
        )
        disclosing_terms = staged(
            _find_disclosing_terms(cooccurrences, policy), scratch
        )
        disclosures_by_text = staged(
            _collect_disclosures_by_text(cooccurrences, disclosing_terms)
        )

    schema = f"doc_id long, spans {_SPANS_TYPE}, text string"
    redacted = map_batches(
        docs_with_entities.join(disclosures_by_text, "text_hash", "left"),
        redact_batches,
        schema,
    )
    unchanged = docs.where(~_contains_entity(policy)).select(
        "doc_id", F.array().cast(_SPANS_TYPE).alias("spans"), "text"
    )
    return redacted.union(unchanged)
