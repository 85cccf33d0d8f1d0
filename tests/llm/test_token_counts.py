"""Tests for unigram token counts against a reference Viterbi implementation and the ``tokenizers`` library."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from loanloom.llm import corpus
from loanloom.llm.token_counts import (
    UNKNOWN_PENALTY,
    UnigramModel,
    count_tokens,
    load_piece_scores,
    token_totals,
    build_trie_levels,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def scores():
    return load_piece_scores(corpus.tokenizer_file(corpus.PIECE_MODEL))


def viterbi(word, scores, unknown_score):
    best = [(0, 0.0)]
    for end in range(1, len(word) + 1):
        starts = [
            start for start in range(max(0, end - 16), end) if word[start:end] in scores
        ]
        candidates = [
            (best[start][0] + 1, best[start][1] + scores[word[start:end]])
            for start in starts
        ]
        if word[end - 1] not in scores:
            candidates.append(
                (best[-1][0] + len(word[end - 1].encode()), best[-1][1] + unknown_score)
            )
        best.append(max(candidates, key=lambda candidate: candidate[1]))
    return best[-1]


def test_common_prefixes_share_trie_nodes():
    levels = list(build_trie_levels(pa.array(["tea", "to", "ten", "te"])))
    assert ["".join(map(chr, level.points)) for level in levels] == ["t", "eo", "an"]
    assert [sorted(level.words[level.ends]) for level in levels] == [[], [1, 3], [0, 2]]


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abéx", min_size=1, max_size=10), min_size=1, unique=True),
)
def test_best_splits_match_per_word_viterbi_including_ties(piece_scores, words):
    words = [*words, "b" * 64 + "".join(words)]
    counts, total_scores = UnigramModel(piece_scores).best_splits(pa.array(words))
    unknown_score = min(piece_scores.values()) - UNKNOWN_PENALTY
    assert list(zip(counts, total_scores)) == [
        viterbi(word, piece_scores, unknown_score) for word in words
    ]


def test_counts_match_tokenizers_library(scores):
    words = sorted(
        {
            f" {word}"
            for lang in ("aa", "bb", "cc")
            for word in generate_text(1, 1_000, lang).split()
        }
    )
    reference_model = Unigram(list(scores.items()), 0, False)
    counts, _ = UnigramModel(scores).best_splits(pa.array(words))
    assert counts.tolist() == [len(reference_model.tokenize(word)) for word in words]


def test_count_tokens_matches_reference_on_edge_cases(spark, scores):
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def build_expected_row(row):
        words = re.findall(" +[^ ]*", " " + row[1].replace("▁", " ")) if row[1] else []
        splits = [viterbi(word, scores, unknown_score) for word in words]
        return (
            row[0],
            len(words),
            sum(count for count, _ in splits),
            float(sum(score for _, score in splits)),
        )

    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows())), scores
    )
    assert_same_rows(counts_df, map(build_expected_row, edge_case_rows()))


def test_token_totals_handle_null_group_and_empty_input(spark):
    piece_scores = {" ": -2.0, "a": -2.0, " a": -3.0}
    docs_df = documents(
        spark, [(1, "a a", "aa", "web"), (2, "aa", "aa", "web"), (3, None, None, "web")]
    )
    assert_same_rows(
        token_totals(docs_df, piece_scores), [("aa", "web", 2, 4), (None, "web", 1, 0)]
    )
    assert_same_rows(token_totals(documents(spark, []), piece_scores), [])
