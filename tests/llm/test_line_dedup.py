"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import line_dedup
from loanloom.llm.batches import split_words
from loanloom.llm.edit_keys import LineKeys, anchor_kinds, is_within_edit_distance
from loanloom.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    NO_AQE_NO_BROADCAST_CONF,
    assert_same_rows,
    get_max_partition_share,
)
from tests.support import settings as spark_settings

LINE_STRATEGY = st.lists(st.sampled_from("ab"), min_size=3, max_size=7)


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def reference_line_dedup(rows, max_edits, near_words):
    def is_duplicate(line, other):
        comparable = (
            max(len(line), len(other)) >= near_words
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or comparable and distance(line, other) <= max_edits

    seen_lines, results = [], {}
    for doc_id, text in sorted({row[:2] for row in rows if None not in row[:2]}):
        removed, lines = [], text.split("\n")
        for line_no, words in enumerate(map(words_of, lines)):
            if words and any(is_duplicate(words, other) for other in seen_lines):
                removed.append(line_no)
            seen_lines.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = (doc_id, deduped_text, len(removed), removed)
    return [results.get(row[0], (*row[:2], 0, [])) for row in rows]


@settings(max_examples=500)
@given(LINE_STRATEGY, LINE_STRATEGY, st.integers(0, 2))
def test_lines_share_anchor_and_variant_key_iff_within_edit_distance(
    left, right, max_edits
):
    keys = LineKeys(split_words(pa.array([" ".join(left), " ".join(right)])), max_edits)
    anchors = keys.anchors(np.arange(2))
    kinds = anchor_kinds(max_edits)

    def get_variant_keys(line):
        shared = {
            kind[:2]
            for kind, anchor in zip(kinds, anchors[line])
            if anchor in anchors[1 - line]
        }
        return {
            key
            for deleted, segment in shared
            for key in keys.variants(line, deleted, segment)
        }

    within_distance = distance(left, right) <= max_edits
    assert (
        bool(get_variant_keys(0) & get_variant_keys(1))
        == is_within_edit_distance(left, right, max_edits)
        == within_distance
    )


@pytest.mark.parametrize(("max_edits", "near_words"), [(1, 4), (2, 6), (1, 5)])
def test_dedup_matches_brute_force_reference(spark, max_edits, near_words):
    rng = random.Random(max_edits)

    def generate_line():
        if rng.random() < 1 / 3:
            return f"posted by user{rng.randrange(60)} in the common forum"
        return rng.choice([" ", "\t "]).join(rng.choices("abcdé", k=rng.randint(0, 9)))

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(5)))
        for doc_id in rng.sample(range(-50, 50), 80)
    ] + edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    assert_same_rows(
        dedup_lines(docs, max_edits, near_words),
        reference_line_dedup(rows, max_edits, near_words),
    )


def test_near_duplicates_require_five_words_in_longer_line(spark):
    pairs = [
        ("a b c d e", "a b x d e", [1]),
        ("f g h i j", "f g i j", [1]),
        ("k l m n", "k l m n o", [1]),
        ("1 2 3 4 5 6 7 8", "1 2 3 5 6 7 8", [1]),
        ("p q r s", "p q x s", []),
        ("t u v w", "t u v", []),
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"{first}\n{second}")
            for doc_id, (first, second, _) in enumerate(pairs)
        ],
    )
    result = dedup_lines(docs).select("doc_id", "removed_lines")
    assert_same_rows(
        result, [(doc_id, removed) for doc_id, (_, _, removed) in enumerate(pairs)]
    )


def test_skewed_candidate_verification_is_distributed_across_partitions(
    spark, monkeypatch
):
    def spy_verified(pairs, max_edits):
        with spark_settings(spark, NO_AQE_NO_BROADCAST_CONF):
            partition_shares.append(get_max_partition_share(pairs))
        return original_verified(pairs, max_edits)

    partition_shares = []
    original_verified = line_dedup._verified
    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    rows = [
        (doc_id, f"this entry was posted by user{doc_id} in the common forum")
        for doc_id in range(20_000)
    ]
    result = dedup_lines(documents(spark, rows))
    assert_same_rows(
        result, [(*rows[0], 0, []), *((doc_id, "", 1, [0]) for doc_id, _ in rows[1:])]
    )
    assert partition_shares[0] < 0.3


def test_filter_drops_only_documents_emptied_by_dedup(spark):
    notice = "all rights are reserved by the makers in 2020"
    unchanged = [
        (1, f"{notice}\nown"),
        (4, ""),
        (5, None),
        (None, notice),
        (6, "short one"),
        (7, "short two"),
    ]
    docs = documents(
        spark,
        [*unchanged, (2, f"first\n{notice[:-1]}1\n\nlast"), (3, f"own\n\n{notice}")],
    )
    expected = documents(spark, [*unchanged, (2, "first\n\nlast")])
    assert_same_rows(
        drop_repeated_lines(with_conflicting_columns(docs)),
        with_conflicting_columns(expected),
    )
