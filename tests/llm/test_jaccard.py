"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm import jaccard, neighbourhoods, queries
from loanloom.llm.prefix_tree import PrefixTree, ProbeBatch
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def build_shingles(text, width):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, percent):
    sets = [build_shingles(row[1], width) for row in rows]
    eligible = [
        index for index, row in enumerate(rows) if row[0] is not None and sets[index]
    ]
    adjacency = {
        a: [
            b
            for b in eligible
            if a != b
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        ]
        for a in eligible
    }
    labels, previous = [row[0] for row in rows], None
    while labels != previous:
        previous = labels
        labels = [
            min([label, *(previous[j] for j in adjacency.get(i, ()))])
            for i, label in enumerate(previous)
        ]
    return [
        (row[0], len(sets[i]), labels[i], len(adjacency.get(i, ())))
        for i, row in enumerate(rows)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def build_near_duplicate_corpus():
    """Build borderline near-duplicates, a transitive chain, a large cluster, and texts sharing only a passage."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([4, 12, 25, 60, 150, 400, 1500]):
        texts += [
            apply_random_edits(
                generate_text(seed, length), rng.randint(0, 1 + length // 20), rng
            )
            for _ in range(12)
        ]
    chain = generate_text(50, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 120, 4)]
    texts += [
        apply_random_edits(generate_text(60, 120), rng.randint(0, 3), rng)
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(70, 60)} {generate_text(seed, rng.randint(1, 20))}"
        for seed in range(100, 140)
    ]
    texts += [
        f"{generate_text(80, 200)} {generate_text(seed, rng.choice([2, 16, 16, 34, 34]))}"
        for seed in range(200, 280)
    ]
    texts += [
        "Mixed CASE words here",
        "mixed case\n WORDS\there",
        "École",
        "école",
        "one",
        "one one",
        "one one one",
    ]
    rng.shuffle(texts)
    return [
        *((index % 340 - 5, text) for index, text in enumerate(texts)),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "salted"), [(3, 90, False), (5, 80, False), (5, 80, True)]
)
def test_clusters_and_neighbour_counts_match_brute_force_across_tiles(
    spark, monkeypatch, width, percent, salted
):
    monkeypatch.setattr(neighbourhoods, "TILE_SHINGLES", 4_096)
    if salted:
        monkeypatch.setattr("loanloom.operators.skew.BROADCAST_BYTES", -1)
        monkeypatch.setattr("loanloom.operators.skew.SALTS", 3)
    rows = build_near_duplicate_corpus()
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    assert_same_rows(
        jaccard.cluster_near_duplicates(docs, width, percent / 100),
        brute_force_clusters(rows, width, percent),
    )


def test_large_cluster_is_counted_without_all_pairs_comparison(spark, monkeypatch):
    def spy_pairings(*args):
        pairings = original_pairings(*args)
        pairing_counts.append(pairings.count())
        return pairings

    pairing_counts = []
    original_pairings = neighbourhoods._pairings
    words = generate_text(1, 200).split()
    monkeypatch.setattr(neighbourhoods, "_pairings", spy_pairings)
    near_duplicates = [
        " ".join([*words[: seed % 200], f"own{seed}", *words[seed % 200 + 1 :]])
        for seed in range(3_000)
    ]
    partial_overlaps = [
        f"{generate_text(2, 200)} {' '.join(f'w{seed}x{i}' for i in range(16))}"
        for seed in range(3_000)
    ]
    result = jaccard.cluster_near_duplicates(
        documents(spark, enumerate(near_duplicates + partial_overlaps)), 3, 0.9
    )
    expected = [
        (doc_id, 0, 2_999) if doc_id < 3_000 else (doc_id, doc_id, 0)
        for doc_id in range(6_000)
    ]
    assert_same_rows(result.drop("n_shingles"), expected)
    assert pairing_counts[0] < 12_000


def test_report_matches_reference_query(spark, sample_data):
    expected = run_reference_query(queries.NEAR_DUPLICATE_CLASSES_SQL, sample_data)
    assert_same_rows(queries.near_duplicate_classes(spark, sample_data), expected)


@given(
    st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12),
    st.sets(st.integers(-6, 6), min_size=1),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_finds_similar_pairs_whose_first_shared_key_is_an_entry_key(
    sets, entry_keys, threshold
):
    sorted_sets = [np.array(sorted(keys)) for keys in sets]
    joined = PrefixTree(sorted_sets).join(
        ProbeBatch(sorted_sets), threshold, np.array(sorted(entry_keys))
    )
    assert sorted(
        (indexed, probe) for indexed, probes in joined for probe in probes
    ) == [
        (a, b)
        for a, left in enumerate(sets)
        for b, right in enumerate(sets)
        if Fraction(len(left & right), len(left | right)) >= threshold
        and min(left & right) in entry_keys
    ]


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    base_text = " ".join(words)
    at_threshold = " ".join(words[:12])
    other_text = base_text.replace("w", "v")
    below_threshold = " ".join(words[:11]).replace("w", "v")
    expected = [
        (1, at_threshold),
        (3, other_text),
        (4, below_threshold),
        (5, None),
        (6, None),
        (7, "a"),
        (7, "b"),
        (None, base_text),
    ]
    docs = documents(spark, [*expected, (2, base_text), (3, other_text), (8, "b")])
    result = jaccard.drop_near_duplicates(with_conflicting_columns(docs))
    assert_same_rows(result, with_conflicting_columns(documents(spark, expected)))


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.cluster_near_duplicates(documents(spark, []), threshold=0)
