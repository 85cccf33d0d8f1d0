"""Write DataFrames of pages to ``.warc.gz`` web archives and read them back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm import warc_records
from loanloom.llm.batches import SLICE_BYTES, chunk_ranges
from loanloom.llm.corpus import make_output_folder
from loanloom.llm.tasks import map_batches, open_file, published_file
from loanloom.llm.warc_records import Record, WarcError
from loanloom.operators.skew import join_groups
from loanloom.sources.filesystem import decode_path
from loanloom.sources.scratch import passing_folder, staged

FILE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _build_page_record(page: dict, date: str) -> bytes:
    """Build a page's gzipped record. A revisit omits the payload but keeps the HTTP header, including its length."""
    http_header = _HTTP_HEADER.format(len(page["payload"]))
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_CHARACTERS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
        headers["WARC-Refers-To-Page-ID"] = page["refers_to"]
    return warc_records.build_gzip_member(
        headers, http_header.encode() + (b"" if is_revisit else page["payload"])
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per page to an empty folder, and return each new ``file`` with its number of ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is written as a
    response and the rest as revisit records. Files roll over once they reach ``file_bytes``. Null ``html`` becomes an
    empty payload, a null ``url`` becomes ``about:blank``, and no payload is truncated. Duplicate rows produce identical
    records. A page with a null id can be a revisit but is never the target of one. Empty input produces no files.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = make_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_gzip_members(batch: pa.RecordBatch) -> Iterator[bytes]:
        for start, end in chunk_ranges(batch["size"].to_numpy(), SLICE_BYTES):
            yield from (
                _build_page_record(page, date) for page in batch[start:end].to_pylist()
            )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = chain.from_iterable(map(build_gzip_members, batches))
        for index, first_member in enumerate(members):
            path = f"{folder}/pages-{TaskContext.get().partitionId():07d}-{index:05d}.warc.gz"
            n_records = 0
            with published_file(path) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    n_records += 1
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [path], "records": [n_records]})

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).selectExpr("*", "length(payload) AS size", "sha2(payload, 256) AS digest")
    # Count small payloads too: they never become revisits, but the empty payload may be the hottest join key.
    by_digest = payloads.groupBy("digest")
    with passing_folder(spark, "warc") as scratch:
        duplicates = by_digest.agg(
            F.min("page_id").alias("original"), F.count("*").alias("pages")
        ).where("pages > 1")
        duplicates = staged(duplicates, scratch)
        joined = join_groups(
            payloads,
            duplicates,
            ["digest"],
            "pages",
            spread_by=["page_id", "url"],
            how="left",
        )
        is_revisit = (F.col("size") >= min_revisit_bytes) & ~F.col(
            "original"
        ).eqNullSafe(F.col("page_id"))
        joined = joined.withColumn("refers_to", F.when(is_revisit, F.col("original")))
        # Sort deterministically so a retried task splits its files at the same records.
        sorted_pages = joined.drop("original", "pages").sortWithinPartitions(
            "page_id", "digest", "url"
        )
        return staged(
            map_batches(sorted_pages, write_files, "file string, records long")
        )


def _parse_record(record: Record) -> dict:
    """Verify a record's digests and return its column values."""
    http_headers, payload = record.verified_payload()
    is_revisit = record.headers.get("warc-type") == "revisit"
    return {
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "page_id": warc_records.number(record.headers, "warc-page-id"),
        "refers_to": warc_records.number(record.headers, "warc-refers-to-page-id"),
        "payload_bytes": (
            warc_records.number(http_headers, "content-length")
            if is_revisit
            else len(payload)
        ),
        "payload_digest": record.headers.get("warc-payload-digest"),
        "payload": None if is_revisit else payload,
    }


def _read_file_rows(path: str, strict: bool) -> Iterator[dict]:
    with open_file(path) as file:
        for offset, result in warc_records.read_records(file, _parse_record):
            is_corrupt = isinstance(result, WarcError)
            if is_corrupt and strict:
                raise WarcError(f"{path} at byte {offset}: {result}")
            yield {"file": path, "offset": offset} | (
                {"error": str(result)} if is_corrupt else result
            )


def read_warc(
    spark: SparkSession, folder: str, *, with_payload: bool = True, strict: bool = True
) -> DataFrame:
    """Read a folder's ``.warc.gz`` files into one row per record. Each file is streamed by one task, record by record.

    The columns are ``file``, ``offset``, ``record_type``, ``url``, ``page_id``, ``refers_to``, ``payload_bytes``,
    ``payload_digest``, ``payload`` and ``error``. Revisit records have the original payload's length and digest, but a
    null ``payload``. In ``strict`` mode a corrupt record fails the job; otherwise it produces a row with ``error`` set
    and reading continues.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_file_rows(path, strict):
                rows.append(row if with_payload else row | {"payload": None})
                buffered_bytes += len(path) + len(row.get("payload") or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = listing.select(decode_path("_metadata.file_path").alias("path"))
    partitioned_files = files.repartitionByRange(max(1, files.count()), "path")
    return map_batches(
        partitioned_files, read_files, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )
