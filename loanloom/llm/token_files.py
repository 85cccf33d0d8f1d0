"""Store token ids in bit-packed shard files that support random access during training.

Each id uses the minimum bit width for the vocabulary. A shard contains, in little-endian order:

- blocks of ``BLOCK_TOKENS`` ids, least significant bit first; only the last block may be shorter;
- the byte offset of each block, plus the end offset (int64);
- the token offset of each document, plus the end offset (int64);
- the id of each document (int64), and its null flag (one byte);
- a footer: the magic bytes, bits per id, ids per block, block count and document count.

A folder's shards are listed in its ``_manifest`` Parquet table, which is written last.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    chunk_ranges,
    text_slices,
)
from loanloom.llm.byte_tokenizer import ByteTokenizer
from loanloom.llm.corpus import make_output_folder
from loanloom.llm.tasks import map_batches, open_file, published_file
from loanloom.operators.running import with_sums_before
from loanloom.sources.filesystem import FileSystem
from loanloom.sources.scratch import passing_folder, staged

BLOCK_TOKENS = 8_192
SHARD_TOKENS = 1 << 27

_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<8sIIQQ")
_READ_TOKENS = 1 << 20
_MANIFEST_SCHEMA = "shard string, start long, n_docs long, n_tokens long"


def bits_per_id(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def _bit_packing_layout(bits: int) -> tuple[int, int, list[tuple[int, int, int]]]:
    """Return the id and byte counts of the smallest byte-aligned group, and (lane, byte, shift) per id/byte overlap."""
    lanes = 8 // math.gcd(bits, 8)
    overlaps = [
        (lane, byte, 8 * byte - lane * bits)
        for lane in range(lanes)
        for byte in range(lane * bits // 8, ((lane + 1) * bits + 7) // 8)
    ]
    return lanes, lanes * bits // 8, overlaps


def _pad_and_reshape(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % width)).reshape(-1, width)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of up to 32 bits each into a bitstream, padded to a byte boundary."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"an id does not fit into {bits} bits")
    lanes, width, overlaps = _bit_packing_layout(bits)
    rows = _pad_and_reshape(ids.astype(np.uint32, copy=False), lanes)
    packed = np.zeros((len(rows), width), np.uint8)
    for lane, byte, shift in overlaps:
        packed[:, byte] |= (
            rows[:, lane] >> shift if shift >= 0 else rows[:, lane] << -shift
        ).astype(np.uint8)
    return packed.ravel()[: (len(ids) * bits + 7) // 8].tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from a bitstream."""
    lanes, width, overlaps = _bit_packing_layout(bits)
    packed = _pad_and_reshape(np.frombuffer(data, np.uint8), width)
    rows = np.zeros((len(packed), lanes), "<u4")
    for lane, byte, shift in overlaps:
        part = packed[:, byte].astype(np.uint32)
        rows[:, lane] |= part << shift if shift >= 0 else part >> -shift
    rows &= np.uint32((1 << bits) - 1)
    return rows.ravel()[:count]


class ShardReader:
    """Random-access reader for an open shard file. Reads only the blocks that contain the requested ids."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        index_end = file.size() - _FOOTER.size
        if index_end < 0 or not (
            footer := file.read_at(_FOOTER.size, index_end)
        ).startswith(_MAGIC):
            raise ValueError("not a whole token shard")
        _, self.bits, self._block_tokens, n_blocks, n_docs = _FOOTER.unpack(footer)
        n_entries = n_blocks + 1 + n_docs + 1 + n_docs
        index = file.read_at(8 * n_entries + n_docs, index_end - 8 * n_entries - n_docs)
        self._offsets, self.bounds, ids = np.split(
            np.frombuffer(index, "<i8", n_entries), [n_blocks + 1, n_entries - n_docs]
        )
        self.doc_ids = pa.array(
            ids, mask=np.frombuffer(index, bool, n_docs, 8 * n_entries)
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from shard offset ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the shard has no ids from {start} to {end}")
        first_block, skipped = divmod(start, self._block_tokens)
        byte_start, byte_end = self._offsets[
            [first_block, -(-end // self._block_tokens)]
        ].tolist()
        return unpack(
            self._file.read_at(byte_end - byte_start, byte_start),
            self.bits,
            skipped + end - start,
        )[skipped:]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the shard."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])


class _EncodedSlice(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def _encode(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteTokenizer, eos_id: int
) -> Iterator[_EncodedSlice]:
    for batch in batches:
        row_offset = 0
        for texts in text_slices(batch["text"]):
            ids, offsets = tokenizer.encode(texts)
            doc_ids = batch["doc_id"].take(
                np.arange(row_offset, row_offset + len(texts))
            )
            yield _EncodedSlice(
                doc_ids, np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
            )
            row_offset += len(texts)


def _write_shard(
    path: str, slices: Iterable[_EncodedSlice], bits: int, shard_tokens: int
) -> tuple[int, int]:
    """Write slices until the shard is full, and return its document and token counts."""
    doc_ids = []
    lengths = []
    buffer = np.empty(0, np.uint32)
    n_tokens = 0
    with published_file(path) as file:
        for encoded in slices:
            doc_ids.append(encoded.doc_ids)
            lengths.append(encoded.lengths)
            n_tokens += len(encoded.ids)
            buffer = np.concatenate((buffer, encoded.ids))
            full_blocks, buffer = np.split(
                buffer, [len(buffer) - len(buffer) % BLOCK_TOKENS]
            )
            file.write(pack(full_blocks, bits))
            if n_tokens >= shard_tokens:
                break
        file.write(pack(buffer, bits))
        offsets = (
            np.append(np.arange(0, n_tokens, BLOCK_TOKENS), n_tokens) * bits + 7
        ) // 8
        all_doc_ids = pa.concat_arrays(doc_ids)
        index_arrays = (
            offsets,
            lengths_to_offsets(np.concatenate(lengths)),
            all_doc_ids.fill_null(0).to_numpy(),
        )
        file.write(np.concatenate(index_arrays, dtype="<i8").tobytes())
        file.write(all_doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        file.write(
            _FOOTER.pack(_MAGIC, bits, BLOCK_TOKENS, len(offsets) - 1, len(all_doc_ids))
        )
    return len(all_doc_ids), n_tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode the texts, append ``eos_id`` to each, and write them to an empty folder in ascending ``doc_id`` order.

    One range shuffle orders the texts; each task then encodes and streams out shards of about ``shard_tokens`` ids.
    A null or empty text is encoded as ``eos_id`` alone, and no text is truncated. Duplicate rows are all written. Ties
    on ``doc_id`` are broken by text, and null ids sort last. Empty input produces no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = make_output_folder(spark, folder)
    tokenizer = ByteTokenizer(tokenizer_file)
    bits = bits_per_id(max(tokenizer.vocabulary_size, eos_id + 1))
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        slices = _encode(batches, tokenizer_bc.value, eos_id)
        for index, first_slice in enumerate(slices):
            name = f"tokens-{partition_id:07d}-{index:05d}.bin"
            n_docs, n_tokens = _write_shard(
                f"{folder}/{name}", chain([first_slice], slices), bits, shard_tokens
            )
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "shard": [name],
                    "n_docs": [n_docs],
                    "n_tokens": [n_tokens],
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sort_key = F.asc_nulls_last("doc_id")
    sorted_docs = texts.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    sorted_docs = sorted_docs.withColumn("text", F.make_valid_utf8("text"))
    shards = map_batches(
        sorted_docs, write_shards, "task long, shard string, n_docs long, n_tokens long"
    )
    with passing_folder(spark, "shards") as scratch:
        shard_offsets = with_sums_before(
            staged(shards, scratch),
            ["n_tokens"],
            order="shard",
            blocks=["task DIV 1024"],
        )
        manifest = shard_offsets.selectExpr(
            "shard", "n_tokens_before AS start", "n_docs", "n_tokens"
        )
        manifest.write.parquet(f"{folder}/_manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``shard`` file name with its global token offset (``start``), ``n_docs`` and ``n_tokens``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/_manifest/part-*")


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every stored document.

    With ``as_bytes``, ids are returned as little-endian uint32 bytes, which is much cheaper than an array column.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['shard']}") as file:
                shard = ShardReader(file)
                for doc_start, doc_end in chunk_ranges(
                    np.diff(shard.bounds), _READ_TOKENS
                ):
                    offsets = shard.bounds[doc_start : doc_end + 1]
                    ids, rel_offsets = (
                        shard.tokens(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[doc_start:doc_end],
                            "start": offsets[:-1] + entry["start"],
                            "n_tokens": np.diff(offsets),
                            "ids": (
                                as_binary(ids, rel_offsets)
                                if as_bytes
                                else as_lists(ids.astype(np.int32), rel_offsets)
                            ),
                        }
                    )

    manifest = read_manifest(spark, folder)
    shards = manifest.repartitionByRange(max(1, manifest.count()), "shard")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(shards, read_shards, schema)
