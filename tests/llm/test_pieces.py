"""Tests for SentencePiece encoding and decoding against the reference library."""

from __future__ import annotations

import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanloom.llm import corpus, queries
from loanloom.llm.pieces import PieceCodec, PieceModel, encode_documents
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def model_file():
    return corpus.tokenizer_file(corpus.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@given(
    st.lists(st.text() | st.text("aeinst -=\n▁", max_size=80), min_size=1, max_size=5)
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@given(
    st.lists(
        st.sampled_from([0, 35, 259, 264, 28705])
        | st.integers(3, 258)
        | st.integers(3, 31_999)
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    with_bos_eos = [1, *ids, 2]
    assert model.decode(pa.array([with_bos_eos], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(with_bos_eos)
    ]


@pytest.mark.parametrize(
    "word",
    [
        "a" * 50_000,
        " " * 50_001,
        generate_text(1, 5_000).replace(" ", "") + "\U00010348",
    ],
    ids=len,
)
def test_merge_order_matches_sentencepiece_for_very_long_words(model, library, word):
    assert model.encode(pa.array([word])).to_pylist() == [library.encode(word)]


def test_encodes_every_row_and_checks_round_trip(spark, model_file, library):
    rows = edge_case_rows()
    encoded = [(row[0], row[1] or "", library.encode(row[1] or "")) for row in rows]
    assert_same_rows(
        encode_documents(with_conflicting_columns(documents(spark, rows)), model_file),
        [
            (doc_id, len(ids), ids, library.decode(ids) == text)
            for doc_id, text, ids in encoded
        ],
    )


def test_decodes_stored_ids_and_maps_null_to_empty_string(spark, model_file, library):
    ids_df = spark.createDataFrame(
        [(library.encode("a  b"),), (None,), ([],)], "ids array<int>"
    )
    assert_same_rows(
        ids_df.select(PieceCodec(spark, model_file).decode(F.col("ids"))),
        [("a  b",), ("",), ("",)],
    )


def test_report_hashes_token_ids_and_decoded_text_in_one_pass(
    spark, sample_data, library
):
    def build_expected_row(doc):
        ids = library.encode(doc.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode())
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    report = queries.piece_round_trips(spark, sample_data)
    assert_same_rows(
        report,
        map(build_expected_row, corpus.read_documents(spark, sample_data).collect()),
    )
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count(") ArrowEvalPython") == 1
    )
