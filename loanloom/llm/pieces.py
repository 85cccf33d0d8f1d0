"""SentencePiece encoding and decoding using vectorised BPE merges.

The distinct words in a batch of texts are stored in one flat symbol array. Each round merges the leftmost
lowest-ranked pair in every word at once and compacts the arrays, until no mergeable pair remains.
The ``sentencepiece`` library is only used to load the model file. No shuffle is required.
"""

from __future__ import annotations

import codecs
import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanloom.llm.batches import (
    SLICE_BYTES,
    SplitTexts,
    as_binary,
    as_lists,
    lengths_to_offsets,
    code_points,
    flatten_lists,
    to_byte_buffer,
    chunk_ranges,
    split_before,
)
from loanloom.llm.tasks import map_texts, map_values, make_struct_array

SPACE_MARK = "\u2581"
_UNKNOWN_SURFACE = " \u2047 "

# Each merge takes one round, so the cost is quadratic in word length. Longer words use a priority queue instead.
MAX_VECTORISED_WORD_LENGTH = 512

# Detects models that normalise text or use any algorithm other than BPE with byte fallback.
_PROBE_TEXT = "  Ｔhe ﬁrst  naïve unbelievably\tlong-winded\n\U00010348 2024 "

codecs.register_error("loanloom.each_byte", lambda error: ("\ufffd", error.start + 1))


def split_space_prefixed_words(texts: pa.Array) -> SplitTexts:
    """Prepend a space to each non-empty text and split before every run of spaces."""
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
    )
    data, offsets = to_byte_buffer(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_space = data == ord(" ")
    return split_before(
        data, offsets, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    )


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map non-special pieces, written with plain spaces, to their ids. Raise if a piece spans multiple words."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        index
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    ]
    pieces = {model.id_to_piece(index).replace(SPACE_MARK, " "): index for index in ids}
    if any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError("models whose pieces span several words are not supported")
    return pieces


class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no text normalisation.

    A symbol is a piece id or, for an out-of-vocabulary character, the bitwise complement of its code point.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        pieces = get_text_piece_ids(model)
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        char_ids = {
            ord(piece): index for piece, index in pieces.items() if len(piece) == 1
        }
        self._characters = np.full(max(char_ids) + 2, -1, np.int32)
        self._characters[list(char_ids)] = list(char_ids.values())

        merges = [
            (pieces[piece[:split]], pieces[piece[split:]], index)
            for piece, index in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        ]
        left, right, merged = np.array(merges, np.int64).T
        self._pairs = pd.Index(left << 32 | right)
        self._merges_at_all = np.isin(np.arange(len(model) + 1), (left, right))
        # The first id past the vocabulary is the "no merge" sentinel, which ranks last.
        self._no_merge = len(model)
        self._merged = np.append(merged, self._no_merge).astype(np.int32)
        costs = [-model.get_score(index) for index in range(len(model))]
        self._ranks = np.unique([*costs, np.inf], return_inverse=True)[1].astype(
            np.int64
        )

        surfaces = {index: piece.encode() for piece, index in pieces.items()}
        self._opens_with_space = np.array(
            [surfaces.get(index, b"")[:1] == b" " for index in range(len(model))]
        )
        surfaces |= {
            index: bytes([byte]) for byte, index in enumerate(self._byte_ids.tolist())
        }
        surfaces[model.unk_id()] = _UNKNOWN_SURFACE.encode()
        self._surfaces = pa.array(
            [surfaces.get(index, b"") for index in range(len(model))], pa.binary()
        )

        if self.encode(pa.array([_PROBE_TEXT]), framed=False).to_pylist() != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and without normalisation"
            )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        active: np.ndarray,
        slots: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge the words at ``slots`` in place. Each merge overwrites its left slot and deactivates its right one."""
        merges = self._merge_of(symbols[slots], np.roll(symbols[slots], -1))
        merges[np.cumsum(lengths) - 1] = self._no_merge
        while len(slots):
            offsets = lengths_to_offsets(lengths)
            rank_position_keys = self._ranks.take(merges) << 32 | np.arange(len(slots))
            best = np.minimum.reduceat(rank_position_keys, offsets[:-1]) & 0xFFFFFFFF
            has_merge = merges[best] != self._no_merge
            positions = best[has_merge]
            starts = offsets[:-1][has_merge]
            ends = offsets[1:][has_merge]

            symbols[slots[positions]] = merges[positions]
            active[slots[positions + 1]] = False
            merges[positions] = self._no_merge
            with_prev = positions[positions > starts]
            with_next = positions[positions + 2 < ends]
            merges[with_prev - 1] = self._merge_of(
                symbols[slots[with_prev - 1]], symbols[slots[with_prev]]
            )
            merges[with_next] = self._merge_of(
                symbols[slots[with_next]], symbols[slots[with_next + 2]]
            )

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[positions + 1] = False
            slots = slots[keep_mask]
            merges = merges[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_from_queue(
        self, symbols: np.ndarray, active: np.ndarray, merge_table: dict[int, int]
    ) -> None:
        """Merge one very long word using a priority queue, in the same order as ``_merge_in_rounds``."""
        word, heap = [*symbols.tolist(), -1], []
        next_slot = list(range(1, len(word) + 1))
        prev_slot = list(range(-1, len(word)))

        def get_merge(slot: int) -> int | None:
            return (
                merge_table.get(word[slot] << 32 | word[next_slot[slot]])
                if slot >= 0 and active[slot]
                else None
            )

        def enqueue_merge(slot: int) -> None:
            if (merged := get_merge(slot)) is not None:
                heapq.heappush(heap, (self._ranks.item(merged), slot, merged))

        for slot in range(len(symbols)):
            enqueue_merge(slot)
        while heap:
            _, slot, merged = heapq.heappop(heap)
            if get_merge(slot) == merged:
                word[slot], active[next_slot[slot]] = merged, False
                next_slot[slot] = next_slot[next_slot[slot]]
                prev_slot[next_slot[slot]] = slot
                enqueue_merge(prev_slot[slot])
                enqueue_merge(slot)
        symbols[:] = word[:-1]

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace out-of-vocabulary characters with the token ids of their UTF-8 bytes."""
        unknown_codes = ~symbols[symbols < 0]
        widths = np.ones(len(symbols), np.int64)
        widths[symbols < 0] = utf8_widths(unknown_codes)
        ids = np.repeat(symbols, widths)
        utf8_bytes = unknown_codes.astype("<i4").tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, lengths_to_offsets(widths)[offsets]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        char_codes, offsets = code_points(words)
        char_ids = self._characters.take(char_codes, mode="clip")
        symbols = np.where(char_ids < 0, ~char_codes, char_ids)
        active = np.ones(len(char_codes), bool)
        # Splitting at characters that never merge is safe, and keeps words short even in scripts without spaces.
        is_boundary = np.append(~self._merges_at_all[char_ids], True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        is_short = lengths <= MAX_VECTORISED_WORD_LENGTH
        self._merge_in_rounds(
            symbols,
            active,
            np.flatnonzero(np.repeat(is_short, lengths)),
            lengths[is_short],
        )
        if not is_short.all():
            merge_table = dict(zip(self._pairs.tolist(), self._merged.tolist()))
            for start, end in zip(
                boundaries[:-1][~is_short], boundaries[1:][~is_short]
            ):
                self._merge_from_queue(
                    symbols[start:end], active[start:end], merge_table
                )
        return self._with_byte_fallback(
            symbols[active], lengths_to_offsets(active)[offsets]
        )

    def encode(self, texts: pa.Array, framed: bool = True) -> pa.ListArray:
        """Encode non-null texts as token ids, adding the BOS and EOS ids if ``framed``."""
        words = split_space_prefixed_words(texts)
        ids, offsets = words.joined(*self._encode_words(words.distinct))
        if framed:
            ids = np.insert(
                ids,
                np.repeat(offsets, 2)[1:-1],
                np.tile([self.begin_id, self.end_id], len(texts)),
            )
            offsets = offsets + 2 * np.arange(len(offsets))
        return as_lists(ids, offsets)

    def _decode_slice(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = as_binary(data, byte_offsets[offsets])
        # Strip the leading space added during encoding, if the first non-empty piece starts with one.
        has_prefix = np.diff(byte_offsets[offsets]) > 0
        first_piece = (
            np.searchsorted(
                byte_offsets, byte_offsets[offsets[:-1][has_prefix]], "right"
            )
            - 1
        )
        has_prefix[has_prefix] = self._opens_with_space[ids[first_piece]]
        texts = pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    text.decode(errors="loanloom.each_byte")
                    for text in texts.to_pylist()
                ],
                pa.string(),
            )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        ranges = chunk_ranges(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), SLICE_BYTES
        )
        chunks = [self._decode_slice(id_lists[start:end]) for start, end in ranges]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()


def utf8_widths(char_codes: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return np.searchsorted([0x80, 0x800, 0x10000], char_codes, "right") + 1


class PieceCodec:
    """Column functions for one model. Its lookup tables are bounded by the vocabulary size and broadcast once."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        self._model = spark.sparkContext.broadcast(PieceModel(model_file))

    def encode(self, text: Column | str, framed: bool = True) -> Column:
        """Encode text as token ids, matching ``sentencepiece`` exactly. Null is treated as an empty string."""
        return map_texts(
            text, lambda texts: self._model.value.encode(texts, framed), "array<int>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. Null decodes to an empty string; an out-of-vocabulary id fails the job."""
        return map_values(
            ids, lambda id_lists: self._model.value.decode(id_lists), "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids``, including BOS and EOS, and their ``decoded`` text."""

        def with_decoded(id_lists: pa.Array) -> pa.Array:
            return make_struct_array(
                ids=id_lists, decoded=self._model.value.decode(id_lists)
            )

        return map_values(
            self.encode(text), with_decoded, "ids array<int>, decoded string"
        )


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenise documents into ``doc_id``, ``n_tokens``, ``ids`` and ``is_lossless`` (decoding restores the text).

    Returns one row per input row, including duplicates and null ids; empty input gives empty output. Null or empty
    text encodes to just the BOS and EOS ids. Texts are never truncated. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    round_trip = PieceCodec(docs.sparkSession, model_file).round_trip(text)
    return docs.select(
        "doc_id", text.alias("text"), round_trip.alias("trip")
    ).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.ids",
        "trip.decoded = text AS is_lossless",
    )
