"""Read and write WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple, TypeVar

CHUNK_BYTES = 16 * 1024
MAX_HEADER_BYTES = 1 << 24

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_BYTES = 1 << 20
_DIGEST_ALGORITHMS = frozenset({"md5", "sha1", "sha224", "sha256", "sha384", "sha512"})

Result = TypeVar("Result")


class WarcError(ValueError):
    """Raised when a record is truncated, is malformed, or fails digest verification."""


def build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzip-compressed record, adding the block's digest and length. Headers set to None are omitted."""
    digest = hashlib.sha256(block).hexdigest()
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join((header_text.encode(), _BLANK_LINE, block, _BLANK_LINE)),
        wbits=_GZIP_WBITS,
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name, joining folded lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def number(headers: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a signed 64-bit integer, returning None if it is missing or invalid."""
    value = headers.get(name, "")
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
        else None
    )


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes

    def _verify(self, field: str, data: bytes) -> None:
        """Verify a hex or Base32 digest, if the record declares one with a supported algorithm."""
        algorithm, _, expected = self.headers.get(field, "").lower().partition(":")
        if algorithm.replace("-", "") in _DIGEST_ALGORITHMS:
            digest = hashlib.new(algorithm.replace("-", ""), data).digest()
            if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
                digest
            ).decode().lower().rstrip("="):
                raise WarcError(f"{field} does not match")

    def verified_payload(self) -> tuple[dict[str, str], bytes]:
        """Verify the digests and return the HTTP headers (empty for a non-HTTP block) and the payload."""
        self._verify("warc-block-digest", self.block)
        http_headers, payload = b"", self.block
        if self.headers.get("content-type", "").startswith("application/http"):
            http_headers, _, payload = self.block.partition(_BLANK_LINE)
        if (
            self.headers.get("warc-type") != "revisit"
            and "warc-truncated" not in self.headers
        ):
            self._verify("warc-payload-digest", payload)
        return _parse_headers(http_headers), payload


class _GzipMember:
    """A reader that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, buffered: bytes) -> None:
        self._file, self._waiting = file, buffered
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._data = bytearray()

    def _inflate(self) -> bool:
        """Decompress the next chunk into the buffer. Return False if the member has already ended."""
        if self._inflater.eof:
            return False
        chunk = self._waiting or self._file.read(CHUNK_BYTES)
        try:
            inflated = self._inflater.decompress(chunk, _INFLATE_BYTES)
        except zlib.error as error:
            raise WarcError(f"damaged gzip member: {error}") from error
        if not chunk and not inflated and not self._inflater.eof:
            raise WarcError("the file ends within a gzip member")
        self._data += inflated
        self._waiting = self._inflater.unconsumed_tail
        return True

    def record(self) -> tuple[Record, bytes]:
        """Return the record, validated against its Content-Length, and any bytes read past the end of the member."""
        while (header_end := self._data.find(_BLANK_LINE)) < 0:
            if len(self._data) > MAX_HEADER_BYTES or not self._inflate():
                raise WarcError("the header has no end")
        headers = _parse_headers(self._data[:header_end])
        length = number(headers, "content-length")
        if not self._data.startswith(b"WARC/") or length is None or length < 0:
            raise WarcError("not a WARC header with a Content-Length")
        start = header_end + len(_BLANK_LINE)
        while len(self._data) <= start + length + len(_BLANK_LINE) and self._inflate():
            pass
        if self._data[start + length :] != _BLANK_LINE:
            raise WarcError("the block is not as long as its Content-Length")
        return (
            Record(headers, bytes(memoryview(self._data)[start : start + length])),
            self._inflater.unused_data,
        )


def _skip_to_member(file: BinaryIO, position: int) -> bytes:
    """Scan from ``position`` to the next gzip magic number and return the buffered bytes starting there."""
    file.seek(position)
    window = b""
    while chunk := file.read(CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_index:]
    return b""


def read_records(
    file: BinaryIO, parse_record: Callable[[Record], Result]
) -> Iterator[tuple[int, Result | WarcError]]:
    """Yield each member's offset with the result of ``parse_record``, or with the WarcError if it is invalid."""
    buffered = b""
    while buffered := buffered or file.read(CHUNK_BYTES):
        offset = file.tell() - len(buffered)
        try:
            record, buffered = _GzipMember(file, buffered).record()
            result = parse_record(record)
        except WarcError as error:
            result, buffered = error, _skip_to_member(file, offset + 1)
        yield offset, result
