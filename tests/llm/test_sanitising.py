"""Tests for redacting PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import corpus, queries
from loanloom.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from loanloom.llm.sanitising import RedactionPolicy, sanitise
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0007",
    "255",
    "256",
    "1.2.",
    "4111",
    "1111",
    "é",
]


def reference_find_identifiers(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_find_identifiers_matches_reference(text):
    assert find_identifiers(text) == reference_find_identifiers(text)
    assert re.search(PREFILTER_PATTERN, text) or not reference_find_identifiers(text)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("🙂a@b.c_d@e.f", [("email", 1, 6), ("email", 6, 12)]),
        ("256.1.2.3.4 0.0.0.0255", [("ip", 12, 22)]),
        (
            "4111 1111-1111 1111, 4111111111111112, 4111111111111111 1",
            [("card", 0, 19)],
        ),
        ("+1 (555) 010-99 or +1 555 0109", [("phone", 0, 15)]),
    ],
)
def test_match_failing_validation_is_not_rescanned(text, spans):
    assert find_identifiers(text) == spans


def test_long_runs_take_linear_time():
    start_time = time.process_time()
    assert (
        find_identifiers(f"{'a' * 300_000}@ {'7' * 300_000}.1.2.3 +{'1 ' * 100_000}")
        == []
    )
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize("part_rows", [2, 256])
def test_disclosing_terms_are_generalised_or_removed(spark, monkeypatch, part_rows):
    def embed_in_filler(seed, phrase):
        return f"the {generate_text(seed, 5)} {phrase} {generate_text(-seed, 5)}"

    monkeypatch.setattr("loanloom.operators.skew.SALTS", part_rows)
    disclosing_text = "Zebulon, (Harbourmaster) ann@example.org"
    duplicated_text = "the Quagga 192.0.2.1"
    rows = [(seed, embed_in_filler(seed, disclosing_text)) for seed in (1, 2, 3)]
    rows += [
        (4, f"ANN@example.org {'the ' * 50}🙂 zebulon."),
        (5, "Zebulon alone"),
        (6, "Zebulon 192.0.2.2"),
    ]
    rows += [
        (7, duplicated_text),
        (7, duplicated_text),
        (None, duplicated_text),
        (8, "Dr Who +4111111111111111"),
    ]
    clean_rows = [
        (seed, embed_in_filler(seed, "harvest")) for seed in range(10, 210)
    ] + edge_case_rows()
    sanitised_df = sanitise(
        with_conflicting_columns(documents(spark, rows + clean_rows)),
        RedactionPolicy(protected=r"Dr \w+"),
    )

    expected = [
        (seed, embed_in_filler(seed, "[REMOVED], (Har*) [EMAIL]")) for seed in (1, 2, 3)
    ]
    expected += [
        (4, f"[EMAIL] {'the ' * 50}🙂 [REMOVED]."),
        (5, "Zebulon alone"),
        (6, "Zebulon [IP]"),
    ]
    expected += [(doc_id, "the Quagga [IP]") for doc_id in (7, 7, None)] + [
        (8, "[PROTECTED] +[CARD]")
    ]
    assert_same_rows(
        sanitised_df.drop("spans"), expected + [row[:2] for row in clean_rows]
    )
    spans = sanitised_df.where("doc_id = 1").first().spans
    assert [(kind, rows[0][1][start:end]) for kind, start, end in spans] == [
        ("email", "ann@example.org"),
        ("generalised", "Harbourmaster"),
        ("removed", "Zebulon"),
    ]


def test_scores_single_document_entities_with_per_mention_context(spark):
    cases = {
        1: ("the Quagga 192.0.2.1", "the Qua* [IP]"),
        2: ("the Okapi 192.0.2.2", "the Okapi [IP]"),
        3: (
            f"Tapir 192.0.2.3 {'the ' * 50}Tapir quay 192.0.2.3",
            f"[REMOVED] [IP] {'the ' * 50}[REMOVED] quay [IP]",
        ),
        4: ("the Numbat 192.0.2.4", "the [REMOVED] [IP]"),
        5: ("the Numbat 192.0.2.4", "the [REMOVED] [IP]"),
    }
    clean_rows = [
        (6, "okapi tapir"),
        *((doc_id, "the quay") for doc_id in range(10, 5_000)),
    ]
    sanitised_df = sanitise(
        documents(
            spark, [(doc_id, text) for doc_id, (text, _) in cases.items()] + clean_rows
        )
    )
    assert_same_rows(
        sanitised_df.drop("spans"),
        [(doc_id, text) for doc_id, (_, text) in cases.items()] + clean_rows,
    )


@pytest.mark.parametrize("commonest", [0, 100])
def test_removes_disclosing_terms_anywhere_in_entity_documents(
    spark, monkeypatch, commonest
):
    def make_letter_rows(name, occupation, email):
        distant_rows = [
            (doc_id, f"{name} {occupation} {'the ' * 50}{sign_off} {email}")
            for doc_id, sign_off in enumerate(sign_offs.split())
        ]
        return [
            *distant_rows,
            (8, f"{occupation} {email}"),
            (9, f"the {occupation} {email}"),
        ]

    monkeypatch.setattr("loanloom.llm.sanitising.HOT_KEYS", commonest)
    sign_offs = "yours regards thanks"
    clean_rows = [
        (doc_id, f"the {sign_offs}{' pilot' * (doc_id < 13)}")
        for doc_id in range(10, 210)
    ]
    sanitised_df = sanitise(
        documents(
            spark, make_letter_rows("Zebulon", "pilot", "ann@example.org") + clean_rows
        )
    )
    assert_same_rows(
        sanitised_df.drop("spans"),
        make_letter_rows("[REMOVED]", "[REMOVED]", "[EMAIL]") + clean_rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(sanitise(documents(spark, [])), [])


def test_report_counts_and_hashes_identifiers(spark, sample_data):
    text_by_doc_id = dict(
        corpus.read_documents(spark, sample_data).select("doc_id", "text").collect()
    )
    report = queries.personal_data_spans(spark, sample_data).collect()
    assert sorted(row.doc_id for row in report) == sorted(text_by_doc_id)
    for row in report:
        spans = reference_find_identifiers(text_by_doc_id[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            serialised_spans.count(kind) for kind in IDENTIFIER_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
