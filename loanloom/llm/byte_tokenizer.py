"""Text encoding with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loanloom.llm.batches import (
    as_binary,
    lengths_to_offsets,
    to_byte_buffer,
    split_before,
)

# Each worker's cache is bounded by entry count and word length.
REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 2_000

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _splits_at_spaces(config: dict) -> bool:
    """Check that per-word encoding (with leading whitespace) matches whole-text encoding and covers every byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            character in config["model"]["vocab"] for character in ByteLevel.alphabet()
        )
        and not any(
            tok["lstrip"] or tok["rstrip"] or re.search(r"[\s.,]", tok["content"])
            for tok in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find safe split positions: spaces and newlines known not to follow whitespace, and ``.`` or ``,`` after a-z."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    is_safe = prev_bytes > ord(" ")
    non_ascii = np.flatnonzero(prev_bytes >= 0x80)
    is_safe[non_ascii] = ~np.isin(data[spaces[non_ascii] - 2], _WIDE_SPACE_BYTES)
    punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return np.concatenate(
        (
            spaces[is_safe],
            punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))],
        )
    )


class ByteTokenizer:
    """A tokenizer loaded from a file that can be serialised to executors. It never adds special tokens or truncates.

    Falls back to encoding whole texts if tokens may depend on neighbouring words.
    """

    def __init__(self, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        self._definition = json.dumps(
            config | {"truncation": None, "padding": None, "post_processor": None}
        )
        self._by_word = _splits_at_spaces(config)
        self._known: dict[bytes, bytes] = {}
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id. A byte-level vocabulary represents each byte as one character."""
        sizes = np.array(
            [
                len(self._library.id_to_token(token_id) or "")
                for token_id in range(self.vocabulary_size)
            ]
        )
        for token_id, token in self._library.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _ask(self, text: bytes) -> np.ndarray:
        (encoding,) = self._library.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _ask_together(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids, batching words into one text where a token boundary is guaranteed."""
        text = b"".join(words)
        offsets = lengths_to_offsets(list(map(len, words)))
        boundaries = _find_word_boundaries(np.frombuffer(text, np.uint8))
        spans = pairwise(offsets[~np.isin(offsets, boundaries, kind="table")].tolist())
        ids = np.concatenate([self._ask(text[start:end]) for start, end in spans])
        return (
            as_binary(
                ids,
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
            )
            .to_numpy(False)
            .tolist()
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [self._ask(text).tobytes() for text in words]
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > REMEMBERED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._known) - REMEMBERED_WORDS * 3 // 4):
                self._known.popitem()
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                batch_indices,
                self._ask_together([words[index] for index in batch_indices]),
            ):
                encoded[index] = ids
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[index]] = ids
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a ragged array of token ids."""
        data, offsets = to_byte_buffer(texts)
        words = split_before(
            data, offsets, _find_word_boundaries(data) if self._by_word else offsets
        )
        distinct_words = (
            words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, byte_offsets = to_byte_buffer(
            pa.array(self._ids_of(distinct_words), pa.binary())
        )
        return words.joined(id_bytes.view(np.uint32), byte_offsets // 4)
