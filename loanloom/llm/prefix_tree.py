"""Prefix-tree similarity join of two bounded collections of ordered sets, run within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from loanloom.llm.batches import lengths_to_offsets, row_indices

# Number of keys in the first chunk. Long edges are scanned in chunks so probes that cannot match are pruned early.
_INITIAL_CHUNK_SIZE = 128


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


class ProbeBatch:
    """A batch of ordered sets that traverse a tree together. ``holds`` returns a key-by-probe membership matrix."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(keys) for keys in sets])
        self._bounds = lengths_to_offsets(self.sizes)
        self._keys, rows = np.unique(np.concatenate(sets), return_inverse=True)
        self._flat = row_indices(self._bounds) * len(self._keys) + rows
        self._holds = np.zeros((len(self._keys) + 1, len(sets)), bool)
        self._holds[rows, row_indices(self._bounds)] = True

    def holds(self, keys: np.ndarray, probe_indices: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self._keys, keys)
        rows[self._keys.take(rows, mode="clip") != keys] = len(self._keys)
        return self._holds[rows][:, probe_indices]

    def remaining(self, key: int, probe_indices: np.ndarray) -> np.ndarray:
        """Count the keys after ``key`` in each probe."""
        search_keys = probe_indices * len(self._keys) + np.searchsorted(
            self._keys, key, "right"
        )
        return self._bounds[probe_indices + 1] - np.searchsorted(
            self._flat, search_keys
        )


class PrefixTree:
    """A path-compressed trie of ordered sets. Each node is represented by a range of the sorted sets and a depth."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._numbers = sorted(
            range(len(sets)), key=lambda set_index: sets[set_index].tobytes()
        )
        self._sets = [sets[set_index] for set_index in self._numbers]
        self._sizes = [len(keys) for keys in self._sets]
        self._shared = [
            _common_prefix_length(left, right) for left, right in pairwise(self._sets)
        ]

    def join(
        self, probes: ProbeBatch, threshold: Fraction, join_keys: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices, each with the probes whose Jaccard similarity to that set meets ``threshold``.

        The overlap along an edge is counted once for all sets below it. A probe is pruned from a subtree as soon as
        either side has too few keys left to reach the required overlap, or if the first key it shares with the
        subtree is not in ``join_keys``, which must be sorted.
        """
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        stack = [
            (
                0,
                len(self._sets),
                0,
                np.arange(len(probes.sizes)),
                np.zeros(len(probes.sizes), np.int64),
            )
        ]
        while stack:
            lo, hi, depth, active, overlap = stack.pop()
            min_size = min(self._sizes[lo:hi])
            max_size = max(self._sizes[lo:hi])
            branch_depth = min(self._shared[lo : hi - 1], default=max_size)
            while depth < branch_depth and len(active):
                chunk = self._sets[lo][
                    depth : min(branch_depth, 2 * depth + _INITIAL_CHUNK_SIZE)
                ]
                depth += len(chunk)
                hits = probes.holds(chunk, active)
                hit_counts = hits.sum(axis=0)
                newly_hit = np.flatnonzero((overlap == 0) & (hit_counts > 0))
                overlap = overlap + hit_counts
                max_overlap = overlap + np.minimum(
                    probes.remaining(chunk[-1], active), max_size - depth
                )
                keep = (
                    max_overlap * denominator
                    >= (probes.sizes[active] + min_size) * numerator
                )
                if len(newly_hit):
                    first_hits = chunk[hits[:, newly_hit].argmax(axis=0)]
                    keep[newly_hit] &= (
                        join_keys.take(
                            np.searchsorted(join_keys, first_hits), mode="clip"
                        )
                        == first_hits
                    )
                active, overlap = active[keep], overlap[keep]
            if not len(active):
                continue
            if branch_depth == max_size:
                matches = active[
                    overlap * denominator
                    >= (probes.sizes[active] + max_size) * numerator
                ]
                yield from ((set_index, matches) for set_index in self._numbers[lo:hi])
            else:
                splits = [
                    index + 1
                    for index in range(lo, hi - 1)
                    if self._shared[index] == branch_depth
                ]
                stack += [
                    (start, end, branch_depth, active, overlap)
                    for start, end in pairwise([lo, *splits, hi])
                ]
