"""Tests for bit-packed token files: lossless round trips, ordering and random access."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm import byte_tokenizer, corpus, queries
from loanloom.llm.batches import as_lists
from loanloom.llm.byte_tokenizer import ByteTokenizer
from loanloom.llm.tasks import open_file, published_file
from loanloom.llm.token_files import (
    ShardReader,
    bits_per_id,
    pack,
    read_manifest,
    read_token_files,
    unpack,
    write_token_files,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return corpus.tokenizer_file(corpus.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return ByteTokenizer(tokenizer_file)


def test_ids_use_minimum_bit_width():
    assert [
        bits_per_id(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 32_768, 32_769, 50_257)
    ] == [1, 1, 2, 15, 15, 16, 16]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1)))
def test_pack_round_trips_as_little_endian_bitstream(bits, numbers):
    ids = [number % (1 << bits) for number in numbers]
    stream = sum(
        token_id << index * bits for index, token_id in enumerate(ids)
    ).to_bytes((len(ids) * bits + 7) // 8, "little")
    assert pack(np.array(ids, np.uint32), bits) == stream
    assert unpack(stream, bits, len(ids)).tolist() == ids


@given(
    st.lists(st.text() | st.text("as' é1.,\n\t  　\x85\x1c"), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_tokenizers_library(tokenizer, library_ids, texts):
    assert as_lists(*tokenizer.encode(pa.array(texts))).to_pylist() == list(
        map(library_ids, texts)
    )


def test_word_cache_eviction_preserves_token_ids(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(byte_tokenizer, "REMEMBERED_WORDS", 100)
    for text in (generate_text(seed, 300) for seed in range(4)):
        assert tokenizer.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_normalising_tokenizer_encodes_full_text():
    tokenizer_path = corpus.tokenizer_file("word_bpe_49k.json")
    text = "Two  Words\nand More"
    expected = (
        Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    )
    assert (
        ByteTokenizer(tokenizer_path).encode(pa.array([text]))[0].tolist() == expected
    )


def test_shards_store_all_rows_in_order_and_support_random_access(
    spark, tmp_path, tokenizer_file, library_ids
):
    long_text = generate_text(1, 100) * 3_000
    rows = [
        (7, "tie b"),
        (7, "tie a"),
        (-3, long_text),
        (2**62, "last"),
        *edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs_df, str(tmp_path), tokenizer_file, 70_000, shard_tokens=1_000
    )

    rows.sort(key=lambda row: (row[0] is None, row[0], row[1] or ""))
    ids_per_doc = [[*library_ids(row[1]), 70_000] for row in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)

    stream = np.concatenate(ids_per_doc)
    shards = read_manifest(spark, str(tmp_path)).collect()
    assert len(shards) > 1
    for name, offset, _, size in shards:
        with open_file(str(tmp_path / name)) as file:
            shard = ShardReader(file)
            assert shard.bits == 17 and shard.document(0)[-1] == 70_000
            for start, end in (
                (0, 0),
                (size // 3, size // 2),
                (size - 1, size),
                (size, size),
            ):
                assert (
                    shard.tokens(start, end).tolist()
                    == stream[offset + start : offset + end].tolist()
                )
            with pytest.raises(IndexError):
                shard.tokens(0, size + 1)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_file, 2)


def test_empty_table_round_trips(spark, tmp_path, tokenizer_file):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, 2)
    assert_same_rows(read_token_files(spark, str(tmp_path)), [])


def test_failed_write_leaves_no_files_and_retry_overwrites(tmp_path):
    with pytest.raises(OSError), published_file(str(tmp_path / "shard")) as file:
        file.write(b"half")
        raise OSError("the executor is lost")
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with published_file(str(tmp_path / "shard")) as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
    with pytest.raises(ValueError), open_file(str(tmp_path / "shard")) as file:
        ShardReader(file)


def test_report_lists_offset_and_checksum_per_document(spark, sample_data, library_ids):
    docs = corpus.read_documents(spark, sample_data).orderBy("doc_id").collect()
    ids_per_doc = [[*library_ids(doc.text), 2] for doc in docs]
    expected = [
        (doc.doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc, offset, ids in zip(
            docs, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
        )
    ]
    assert_same_rows(queries.packed_token_index(spark, sample_data), expected)
