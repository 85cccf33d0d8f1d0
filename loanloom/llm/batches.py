"""Vectorised text helpers for operators that process Arrow batches inside tasks.

A ragged array is a flat array of values plus row offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in slices of about this size to bound task memory. Individual texts are never split.
SLICE_BYTES = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, end)`` ranges of about ``target_size``, exceeding it by less than their last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in slices of bounded size, replacing nulls with empty strings."""
    for start, end in chunk_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    ):
        yield pa.concat_arrays([texts[start:end]]).cast(pa.string()).fill_null("")


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row offsets of a string or binary array without nulls."""
    _, offset_buffer, data = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null strings as a ragged array."""
    utf32_bytes = to_byte_buffer(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit keys with the bijective SplitMix64 finaliser."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class SplitTexts(NamedTuple):
    """Texts split into dictionary-encoded parts, so that each distinct part is processed only once.

    ``distinct`` is the dictionary, ``codes`` holds indices into it, and ``bounds`` holds the row offsets.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, parts: pa.Array, offsets: np.ndarray) -> SplitTexts:
        encoded = parts.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Given one value per distinct part, sum the values of each text's parts."""
        return row_sums(values.take(self.codes), self.bounds)

    def joined(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given a ragged array with one row per distinct part, concatenate the rows of each text's parts."""
        data, byte_offsets = to_byte_buffer(as_binary(values, offsets).take(self.codes))
        return data.view(values.dtype), byte_offsets[self.bounds] // values.itemsize


def split_words(texts: pa.Array) -> SplitTexts:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    data, byte_offsets = to_byte_buffer(words)
    empty_indices = np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
    non_empty_words = as_binary(data, np.delete(byte_offsets, empty_indices)).view(
        pa.string()
    )
    return SplitTexts.of(
        non_empty_words, offsets - np.searchsorted(empty_indices, offsets)
    )


def split_before(
    data: np.ndarray, offsets: np.ndarray, split_positions: np.ndarray
) -> SplitTexts:
    """Split UTF-8 texts before the given byte positions, preserving every byte."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_positions] = is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    return SplitTexts.of(
        as_binary(data, part_offsets).view(pa.string()),
        np.searchsorted(part_offsets, offsets),
    )
