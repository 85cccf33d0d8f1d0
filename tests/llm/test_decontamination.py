"""Tests for benchmark decontamination, using synthetic questions."""

from __future__ import annotations

import re

import pytest

from loanloom.llm import corpus, decontamination, queries
from loanloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    NO_AQE_NO_BROADCAST_CONF,
    assert_same_rows,
    get_max_partition_share,
    settings,
)

QUESTION_TEMPLATE = "{0} walks {2} {3} and then {1} walks {4} {3} more than {5} did. How far does {1} walk in all?"
RENDERED_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "12", "miles", "three", "Alice"
)
PASSAGE = generate_text(7, 60)
NUMBER_LIST_QUESTION = "Sort 14 3 15 92 65 35 89 79 32"
BENCHMARK_ITEMS = [
    (1, RENDERED_QUESTION),
    (1, RENDERED_QUESTION),
    (2, PASSAGE),
    (3, "name the largest moon"),
    (4, "the end"),
    (5, NUMBER_LIST_QUESTION),
    (6, None),
]
STORY = f"Mia {generate_text(8, 14)}"
BENCHMARK_ITEMS += [(7, f"{STORY} Mia {generate_text(9, 20)}")]

# Case name -> (text, expected item IDs, whether the template slot values were changed).
CONTAMINATION_CASES = {
    "as written": (RENDERED_QUESTION, [1], False),
    "in lower case": (RENDERED_QUESTION.lower(), [1], False),
    "in capitals, respaced": (
        RENDERED_QUESTION.upper().replace(" ", " ,\n"),
        [1],
        False,
    ),
    "with a capital on every word": (RENDERED_QUESTION.title(), [1], False),
    "cut into other sentences": (
        re.sub(r"(\S+ ){5}", lambda match: f"{match[0].capitalize()}. ", PASSAGE),
        [2],
        False,
    ),
    "with other values": (
        QUESTION_TEMPLATE.format("Chen", "Dörte", "1,250.5", "km", "7", "Chen"),
        [1],
        True,
    ),
    "twice with other values": (
        f"{QUESTION_TEMPLATE.format('Eve', 'Ali', 1, 'km', 2, 'Eve')} {RENDERED_QUESTION}",
        [1],
        True,
    ),
    "one name became two": (
        QUESTION_TEMPLATE.format("Chen", "Dörte", "5", "km", "7", "Emil"),
        [],
        False,
    ),
    "two names became one": (
        QUESTION_TEMPLATE.format("Chen", "Chen", "5", "km", "7", "Chen"),
        [],
        False,
    ),
    "as written but for a name": (
        QUESTION_TEMPLATE.format("Alice", "Bob", "12", "miles", "three", "Bob"),
        [1],
        False,
    ),
    "long enough before a wrong name": (f"{STORY} Tom", [7], False),
    "13 words of a long item": (" ".join(PASSAGE.split()[20:33]), [2], False),
    "12 words of a long item": (" ".join(PASSAGE.split()[20:32]), [], False),
    "with words put in": (
        PASSAGE.replace(PASSAGE.split()[30], "so to speak"),
        [2],
        False,
    ),
    "shorter than a window": ("name the largest moon", [3], False),
    "too short to tell": ("the end", [], False),
    "its own numbers": (NUMBER_LIST_QUESTION, [5], False),
    "only other numbers": ("Page 1 2 3 4 5 6 7 8 9", [], False),
    "two items": (f"{PASSAGE} {RENDERED_QUESTION}", [1, 2], False),
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, text string"
    ).selectExpr("*", "0 AS doc_id", "0 AS tokens")


@pytest.fixture(scope="module")
def findings(spark, items):
    rows = [
        (i, f"{generate_text(100 + i, 40)} {case[0]} {generate_text(200 + i, 40)}")
        for i, case in enumerate(CONTAMINATION_CASES.values())
    ]
    result = find_contamination(with_conflicting_columns(documents(spark, rows)), items)
    return dict(
        zip(CONTAMINATION_CASES, result.orderBy("doc_id").collect(), strict=True)
    )


@pytest.mark.parametrize("case", CONTAMINATION_CASES)
def test_detects_items_with_consistent_slot_values(findings, case):
    _, item_ids, reparameterised = CONTAMINATION_CASES[case]
    result = findings[case]
    assert (result.contaminated, result.item_ids, result.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_counts_fixed_words_across_full_alignment(spark):
    template = "{} has ${}, {} has ${} and {} has ${}. How much do they have?"
    texts = [
        template.format("Tom", 5, "Ann", 12, "Bob", 20),
        "What is 15% of 240 dollars?",
    ]
    texts += [f"{generate_text(3, 7)} 5 {generate_text(4, 7)} 1 2 3 4 6 7 8 8"]
    cases = [
        (template.format("Eve", 7, "Ali", 30, "Chen", 2), [0], 1.0),
        ("What is 20% of 75 euros?", [1], 1.0),
        (
            f"{generate_text(3, 7)} 50 {generate_text(4, 7)} 10 20 30 40 60 70 80 80",
            [2],
            1.0,
        ),
        (
            f"{generate_text(3, 7)} 50 {generate_text(4, 7)} 10 20 30 40 60 70 80 90",
            [2],
            19 / 23,
        ),
        (template.format("Eve", 7, "Eve", 30, "Chen", 2), [], 0.0),
        ("10 20 30 40 60 70 80 80", [], 0.0),
    ]
    docs = documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    result = find_contamination(
        docs, spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    assert_same_rows(
        result,
        [
            (i, bool(ids), ids, overlap, bool(ids))
            for i, (_, ids, overlap) in enumerate(cases)
        ],
    )


def test_filter_evaluates_rows_independently_without_broadcast(
    spark, items, monkeypatch
):
    monkeypatch.setattr("loanloom.operators.skew.BROADCAST_BYTES", 0)
    clean = [(1, generate_text(1, 50)), *edge_case_rows()]
    contaminated = [
        (1, RENDERED_QUESTION),
        (None, RENDERED_QUESTION),
        *[(2, f"{generate_text(2, 20_000)} {PASSAGE}")] * 2,
    ]
    result = drop_contaminated(
        with_conflicting_columns(documents(spark, clean + contaminated)), items
    )
    assert_same_rows(result, with_conflicting_columns(documents(spark, clean)))


def test_hot_ngram_matches_are_distributed_across_partitions(spark, items, monkeypatch):
    def spy_matches(*args):
        with settings(spark, NO_AQE_NO_BROADCAST_CONF):
            partition_shares.append(
                get_max_partition_share(original_matches(*args).select("doc_id"))
            )
        return original_matches(*args)

    partition_shares = []
    original_matches = decontamination._matches
    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    monkeypatch.setattr("loanloom.operators.skew.BROADCAST_BYTES", 0)
    result = find_contamination(
        documents(spark, enumerate(["name the largest moon"] * 2_000)), items
    )
    assert_same_rows(
        result, [(doc_id, True, [3], 1.0, False) for doc_id in range(2_000)]
    )
    assert partition_shares[0] < 0.3


def test_empty_benchmark_flags_no_documents(spark, items):
    result = find_contamination(
        documents(spark, [(1, RENDERED_QUESTION)]), items.limit(0)
    )
    assert_same_rows(result, [(1, False, [], 0.0, False)])


def test_report_flags_all_exact_matches_and_few_other_documents(spark, sample_data):
    passages = [
        item.text for item in corpus.read_benchmark(spark, sample_data).collect()
    ]
    docs = corpus.read_documents(spark, sample_data).collect()
    exact_ids = {
        doc.doc_id for doc in docs if any(passage in doc.text for passage in passages)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_data)
        .where("contaminated")
        .collect()
    }
    assert (
        exact_ids
        and exact_ids <= flagged_ids
        and len(flagged_ids - exact_ids) <= len(exact_ids) // 10
    )
