"""Tests for language identification, evaluated on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import corpus, queries
from loanloom.llm.language import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELLED_DOCS = [
    (seed, generate_text(seed, 60, lang), lang)
    for seed, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(
            documents(spark, [*LABELLED_DOCS, (-1, None), (-2, "text", None)])
        )
    )


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, sample_data
):
    predictions = queries.document_languages(spark, sample_data).join(
        corpus.read_documents(spark, sample_data), "doc_id"
    )
    held_out = predictions.where("held_out").drop("text").toPandas()
    assert 200 < len(held_out) < 300 and held_out.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert held_out.rejected.mean() < 0.03


def test_classifies_short_texts_and_rejects_unknown_script(model):
    langs = [*SYLLABLES] * 50
    predictions = model.predict(
        pa.array(
            [
                generate_text(1_000 + seed, 4, lang).upper()
                for seed, lang in enumerate(langs)
            ]
        )
    )
    assert predictions.field("lang_pred").to_pylist() == langs
    assert model.predict(pa.array(["совсем другой язык без знакомых букв"]))[0][
        "rejected"
    ].as_py()


def test_texts_without_letters_are_undetermined(spark, model):
    rows = edge_case_rows()
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    for row, result in zip(rows, predictions, strict=True):
        if any(character.isalpha() for character in row[1] or ""):
            assert result.lang_pred in SYLLABLES and 0 < result.score <= 1
        else:
            assert tuple(result) == (row[0], "und", 0.0, True)


def test_filter_preserves_all_columns_of_identified_documents(spark, model):
    valid_rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (None, generate_text(2, 40, "bb"), None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, (3, None), (4, "1 2 3")])
    )
    assert_same_rows(
        drop_unidentified(docs, model),
        with_conflicting_columns(documents(spark, valid_rows)),
    )


def test_training_is_invariant_to_partitioning_and_duplicates(spark, model):
    retrained = train_language_model(
        documents(spark, [*LABELLED_DOCS, *[LABELLED_DOCS[0]] * 50]).repartition(5)
    )
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.threshold == model.threshold
    )


@pytest.mark.parametrize(("label", "name"), [(None, "und"), ("aa", "aa")])
def test_accepts_texts_with_letters_when_trained_on_at_most_one_language(
    spark, label, name
):
    docs = documents(spark, [(1, "some words", label), (2, " ", label)])
    predictions = identify_languages(docs, train_language_model(docs)).drop("score")
    assert_same_rows(predictions, [(1, name, False), (2, "und", True)])


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError):
        train_language_model(
            documents(spark, LABELLED_DOCS), TrainingConfig(max_languages=2)
        )
