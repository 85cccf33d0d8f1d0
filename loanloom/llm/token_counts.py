"""Count tokens under a unigram model, using Viterbi dynamic programming over a trie.

The distinct pre-tokens in a slice of texts form a trie. The best score of a prefix does not depend on its suffix,
so it is computed once per node, level by level. A pre-token's terminal node holds its token count.
No shuffle is needed, and token ids are never materialised.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanloom.llm.batches import code_points
from loanloom.llm.pieces import (
    split_space_prefixed_words,
    get_text_piece_ids,
    utf8_widths,
)
from loanloom.llm.tasks import map_texts, make_struct_array

# An out-of-vocabulary character scores this much below the rarest piece, and counts as one token per byte.
UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21

# With this few branches left at this depth, vectorising a level is not worthwhile, so each is traversed separately.
_BRANCH_THRESHOLD = 16
_DEPTH_THRESHOLD = 64


def load_piece_scores(model_file: str) -> dict[str, float]:
    """Load the log probability of each piece from a SentencePiece model.

    BPE models store ranks instead, which are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = get_text_piece_ids(model)
    scores = np.array([model.get_score(index) for index in pieces.values()])
    if np.all(scores == np.round(scores)):
        weights = 1 / np.arange(1, len(pieces) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(pieces, scores.tolist()))


class _TrieLevel(NamedTuple):
    """The trie nodes at one depth and the words that reach it, with each word's node and whether it ends there."""

    parents: np.ndarray
    points: np.ndarray
    words: np.ndarray
    nodes: np.ndarray
    ends: np.ndarray


def build_trie_levels(words: pa.Array) -> Iterator[_TrieLevel]:
    """Build a trie of non-empty words, level by level. Sorting makes words that share a node adjacent."""
    chars, offsets = code_points(words)
    active_words = pc.sort_indices(words).to_numpy().astype(np.int64)
    cursors = offsets[active_words]
    nodes = np.zeros(len(active_words), np.int64)
    while len(active_words):
        current_chars = chars[cursors]
        is_new_node = (
            np.diff(nodes << _CODE_POINT_BITS | current_chars, prepend=-1) != 0
        )
        children = np.cumsum(is_new_node) - 1
        is_terminal = cursors + 1 == offsets[active_words + 1]
        yield _TrieLevel(
            nodes[is_new_node],
            current_chars[is_new_node],
            active_words,
            children,
            is_terminal,
        )
        active_words = active_words[~is_terminal]
        cursors = cursors[~is_terminal] + 1
        nodes = children[~is_terminal]


class UnigramModel:
    """Pieces and their scores, stored as an automaton with one state per piece prefix. State 0 is the empty prefix."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [-1]
            + [
                states[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        # The last entry is a sentinel for state -1, which matches no piece.
        self._scores = np.array(
            [*(scores.get(prefix, -np.inf) for prefix in prefixes), -np.inf]
        )
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY

    def best_splits(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each word's best segmentation. Ties go to the longer final piece.

        Row ``k`` of the three tables describes the last ``k`` characters of each node: the automaton state they reach,
        and the score and token count of the preceding prefix. Each node inherits these rows from its parent.
        """
        word_counts = np.zeros(len(words), np.int64)
        word_scores = np.zeros(len(words))
        states, scores, counts = (
            np.zeros((1, 1), np.int64),
            np.zeros((1, 1)),
            np.zeros((1, 1), np.int32),
        )
        for depth, level in enumerate(build_trie_levels(words), 1):
            states, scores, counts = (
                table.take(level.parents, axis=1) for table in (states, scores, counts)
            )
            is_active = states >= 0
            states[is_active] = self._steps.get_indexer(
                (states << _CODE_POINT_BITS | level.points)[is_active]
            )
            candidate_scores = self._scores[states]
            is_unknown = np.isinf(candidate_scores[0])
            candidate_scores[0, is_unknown] = self._unknown
            candidate_scores += scores
            best_index = (
                len(candidate_scores) - 1 - candidate_scores[::-1].argmax(axis=0),
                np.arange(len(level.points)),
            )
            score = candidate_scores[best_index]
            count = counts[best_index] + np.where(
                is_unknown & (best_index[0] == 0), utf8_widths(level.points), 1
            )
            finished_words = level.words[level.ends]
            terminals = level.nodes[level.ends]
            word_counts[finished_words], word_scores[finished_words] = (
                count[terminals],
                score[terminals],
            )

            active_rows = (states >= 0).any(axis=1)
            states = np.concatenate((np.zeros_like(states[:1]), states[active_rows]))
            scores = np.concatenate((score[None], scores[active_rows]))
            counts = np.concatenate((count[None], counts[active_rows]), dtype=np.int32)
            if depth >= _DEPTH_THRESHOLD and len(level.words) <= _BRANCH_THRESHOLD:
                for word, node in zip(level.words, level.nodes):
                    paths = list(
                        zip(
                            *(
                                table[:, node].tolist()
                                for table in (states, scores, counts)
                            )
                        )
                    )
                    word_counts[word], word_scores[word] = self._walk_branch(
                        paths, words[word].as_py()[depth:]
                    )
                break
        return word_counts, word_scores

    @cached_property
    def _step_of(self) -> dict[int, int]:
        return {
            transition: state for state, transition in enumerate(self._steps.tolist())
        }

    def _walk_branch(
        self, paths: list[tuple[int, float, int]], suffix: str
    ) -> tuple[int, float]:
        """Extend one node's (state, score, count) paths over ``suffix`` and return the best path's count and score."""
        for char in suffix:
            next_paths = (
                (self._step_of.get(state << _CODE_POINT_BITS | ord(char), -1), *totals)
                for state, *totals in paths
            )
            single_char_path, *longer_paths = next_paths
            paths = [path for path in (single_char_path, *longer_paths) if path[0] >= 0]
            candidates = [
                (score + self._scores.item(state), count + 1)
                for state, score, count in reversed(paths)
            ]
            if self._scores.item(single_char_path[0]) == -np.inf:
                candidates.append(
                    (
                        single_char_path[1] + self._unknown,
                        single_char_path[2] + len(char.encode()),
                    )
                )
            paths.insert(0, (0, *max(candidates, key=itemgetter(0))))
        _, score, count = paths[0]
        return count, score

    def count(self, texts: pa.Array) -> pa.StructArray:
        words = split_space_prefixed_words(texts)
        counts, scores = self.best_splits(words.distinct)
        return make_struct_array(
            n_pretokens=np.diff(words.bounds),
            n_tokens=words.sums(counts),
            log_prob=words.sums(scores),
        )


def count_tokens(
    docs: DataFrame,
    scores: Mapping[str, float],
    keep_cols: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` plus ``n_pretokens``, ``n_tokens`` and ``log_prob`` for each text's most probable segmentation.

    ``scores`` maps each piece to its log probability. Every input row, including duplicates and rows with a null id,
    produces one output row. Empty input returns no rows. Null or empty texts have a count of 0, and no text is
    truncated. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(UnigramModel(scores))
    schema = "n_pretokens long, n_tokens long, log_prob double"
    token_stats = map_texts("text", lambda texts: model.value.count(texts), schema)
    return docs.select(
        F.struct(*keep_cols).alias("carried"), token_stats.alias("figures")
    ).select("carried.*", "figures.*")


def token_totals(
    docs: DataFrame,
    scores: Mapping[str, float],
    group_cols: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Return ``n_docs`` and ``n_tokens`` per group, for planning a training mix. Groups with null keys are included."""
    counts = count_tokens(docs, scores, group_cols)
    return counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
