"""Word shingle sets as sorted 64-bit keys, in a global order that puts rare shingles first.

A key's high bits encode the corpus frequency of the shingle's words, and the remaining bits hold its hash. Word
frequencies are stored in a fixed-size hash table, so sorting the sets needs no join against a table of all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    SplitTexts,
    hash_strings,
    mix64,
    split_words,
    text_slices,
)
from loanloom.llm.tasks import map_batches

WORD_SLOTS = 1 << 18

_RANK_BITS = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> tuple[SplitTexts, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased words, plus the hash and slot of each distinct word."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct)
    return words, hashes, (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)


def compute_word_log_frequencies(docs: DataFrame) -> np.ndarray:
    """Return the log2 of the corpus-wide word count for each of the ``WORD_SLOTS`` hash slots."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_SLOTS, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words, _, slots = _hash_words(texts)
                np.add.at(counts, slots, np.bincount(words.codes, minlength=len(slots)))
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    counts = map_batches(
        docs.selectExpr("string(text) AS text"), count_words, "slot long, words long"
    )
    totals = (
        counts.groupBy("slot")
        .agg(F.log2(F.sum("words")).cast("tinyint").alias("level"))
        .toArrow()
    )
    log_freqs = np.zeros(WORD_SLOTS, np.uint16)
    log_freqs[totals["slot"].to_numpy()] = totals["level"].to_numpy()
    return log_freqs


class Shingler(NamedTuple):
    width: int
    levels: np.ndarray

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle keys of each text.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        words, word_hashes, slots = _hash_words(texts)
        # Zero-pad each text so shingles never cross into the next text and short texts still fill one shingle.
        pad_indices = np.repeat(words.bounds[1:], self.width - 1)
        word_hashes = np.insert(word_hashes.take(words.codes), pad_indices, 0)
        log_freqs = np.insert(self.levels[slots].take(words.codes), pad_indices, 0)

        size = len(log_freqs) - self.width + 1
        keys = word_hashes[:size].copy()
        ranks = log_freqs[:size].copy()
        for shift in range(1, self.width):
            keys *= _MULTIPLIER
            keys += word_hashes[shift : shift + size]
            ranks += log_freqs[shift : shift + size]
        ranks = np.minimum(ranks, (1 << _RANK_BITS) - 1).astype(np.int64) - (
            1 << _RANK_BITS - 1
        )
        keys = ranks << 64 - _RANK_BITS | (mix64(keys) >> _RANK_BITS).view(np.int64)

        for index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            offset = start + index * (self.width - 1)
            count = max(end - start - self.width + 1, min(end - start, 1))
            sorted_keys = np.sort(keys[offset : offset + count])
            yield np.concatenate(
                (sorted_keys[:1], sorted_keys[1:][sorted_keys[1:] != sorted_keys[:-1]])
            )
