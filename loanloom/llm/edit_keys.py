"""Hashed blocking keys for grouping lines within a small word-level edit distance of each other.

Two lines within ``k`` edits share a deletion *variant*: the words left after deleting those in which they differ.
A variant's key also encodes ``k`` gap positions, including those of the deleted words. All lines that share a key
are therefore within ``k`` edits of each other, so each is compared only with the earliest instead of pairwise.

A variant's hash is a sum of position-dependent word hashes, so prefix sums compute each one in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np

from loanloom.llm.batches import SplitTexts, hash_strings, mix64, positions_in_row

_POSITION_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


def _index_combinations(size: int, count: int, repeats: bool) -> np.ndarray:
    """Return all sorted combinations of ``count`` indices below ``size``, one per row."""
    if count == 1:
        return np.arange(size)[:, None]
    index_tuples = list(
        (combinations_with_replacement if repeats else combinations)(range(size), count)
    )
    return np.array(index_tuples, np.int64).reshape(len(index_tuples), count)


def anchor_kinds(max_edits: int) -> list[tuple[int, int, int]]:
    """List the anchor types as (deletion count, variant segment index, deletions before that segment).

    At least one of a variant's ``max_edits + 1`` segments contains no gap and has no more gaps on either side than
    there are segments on that side (Li et al., "Pass-Join", 2011). That segment is contiguous in both lines.
    """
    return [
        (deletions, segment, deletions_before)
        for deletions in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for deletions_before in range(
            max(0, deletions + segment - max_edits), min(deletions, segment) + 1
        )
    ]


class LineKeys:
    """Hash keys for a batch of lines. ``_sums[shift]`` holds prefix sums of word hashes at ``position - shift``."""

    def __init__(self, lines: SplitTexts, max_edits: int) -> None:
        self.max_edits = max_edits
        self.lengths = np.diff(lines.bounds)
        self._starts = lines.bounds[:-1]
        hashes = (
            hash_strings(lines.distinct).take(lines.codes)
            + positions_in_row(lines.bounds).view(np.uint64) * _POSITION_HASH_STEP
        )
        self._sums = np.zeros((max(max_edits, 1) + 1, len(hashes) + 1), np.uint64)
        for prefix_sums in self._sums:
            np.cumsum(mix64(hashes), out=prefix_sums[1:])
            hashes -= _POSITION_HASH_STEP
        self._gap_keys = mix64(
            ~np.arange(self.lengths.max(initial=0) + 1, dtype=np.uint64)
        )

    def digests(self) -> np.ndarray:
        """Return two rows of 64-bit hashes that together fingerprint each line's word sequence."""
        return (
            self._sums[:2, self._starts + self.lengths] - self._sums[:2, self._starts]
        ).view(np.int64)

    def anchors(self, line_indices: np.ndarray) -> np.ndarray:
        """Return one row of anchor hashes per given line, in ``anchor_kinds`` order.

        Lines that share a variant share one of its anchors. An anchor is meaningless if its type deletes more words
        than the line has.
        """
        anchors, num_segments = [], self.max_edits + 1
        for deletions, segment, deletions_before in anchor_kinds(self.max_edits):
            length, start = (
                self.lengths[line_indices] - deletions,
                self._starts[line_indices] + deletions_before,
            )
            offsets = [
                start + length * boundary // num_segments
                for boundary in (segment, segment + 1)
            ]
            prefix_sums = self._sums[deletions_before].take(offsets, mode="clip")
            anchors.append(
                prefix_sums[1]
                - prefix_sums[0]
                + mix64((length * num_segments + segment).view(np.uint64))
            )
        return np.stack(anchors, axis=1).view(np.int64)

    def variants(self, line_index: int, deletions: int, segment: int) -> np.ndarray:
        """Return the keys of all variants of a line with ``deletions`` words removed and no gap inside ``segment``."""
        length = int(self.lengths[line_index])
        start = self._starts[line_index]
        low, high = (
            (length - deletions) * boundary // (self.max_edits + 1)
            for boundary in (segment, segment + 1)
        )

        def filter_gaps(gaps: np.ndarray) -> np.ndarray:
            return gaps[((gaps <= low) | (gaps >= high)).all(axis=1)]

        shifts = np.arange(deletions)
        gaps = filter_gaps(
            _index_combinations(length, deletions, repeats=False) - shifts
        )
        extra_gaps = filter_gaps(
            _index_combinations(
                length - deletions + 1, self.max_edits - deletions, repeats=True
            )
        )
        deleted_positions = start + gaps + shifts
        base_sum = (
            self._sums[deletions, start + length : start + length + 1]
            - self._sums[0, start]
        )
        corrections = (
            self._sums[shifts + 1, deleted_positions + 1]
            - self._sums[shifts, deleted_positions]
        )
        keys = mix64(base_sum - corrections.sum(axis=1)) + self._gap_keys[gaps].sum(
            axis=1
        )
        return (
            np.add.outer(keys, self._gap_keys[extra_gaps].sum(axis=1))
            .ravel()
            .view(np.int64)
        )


def _single_edit_remainders(
    left: Sequence, right: Sequence
) -> Iterator[tuple[Sequence, Sequence]]:
    yield from ((left[1:], right[1:]), (left[1:], right), (left, right[1:]))


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if left == right:
        return True
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return False
    start = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(*rest, max_edits - 1)
        for rest in _single_edit_remainders(left[start:], right[start:])
    )
