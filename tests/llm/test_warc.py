"""Tests for WARC files: lossless round trips, revisit records and deliberately corrupted input."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from loanloom.llm import queries
from loanloom.llm.warc import read_warc, write_warc
from loanloom.llm.warc_records import WarcError, build_gzip_member, read_records
from tests.llm.corpora import run_reference_query, with_conflicting_columns
from tests.support import assert_same_rows, settings

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_MEMBER = build_gzip_member({"WARC-Type": "resource"}, b"good")


def read_payloads(data):
    return [
        result
        for _, result in read_records(
            io.BytesIO(data), lambda record: record.verified_payload()[1]
        )
    ]


def make_modified_member(old, new):
    return gzip.compress(gzip.decompress(VALID_MEMBER).replace(old, new))


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    large_html = random.Random(0).randbytes(2_000_000).hex()
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    responses = [
        (-1, html_100_bytes),
        (-1, html_100_bytes),
        (1, html_99_bytes),
        (2, html_99_bytes),
        (3, None),
        (4, ""),
        (5, large_html),
        (6, warc_like_html),
    ]
    revisits = [(7, html_100_bytes), (None, html_100_bytes)]
    urls = {3: None, 6: "http://example.com/a b\r\nWARC-Type: forged"}
    rows = [
        (page_id, urls.get(page_id, "http://example.com/"), html)
        for page_id, html in responses + revisits
    ]
    output_dir = str(tmp_path / "with space")
    files = write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        output_dir,
        file_bytes=1_000,
    ).collect()
    assert len(files) > 1 and sum(file.records for file in files) == len(rows)
    for file in files:
        with gzip.open(file.file.removeprefix("file:")) as decompressed:
            assert decompressed.read().startswith(b"WARC/1.1\r\n")

    def build_expected_row(page, refers_to):
        payload = (page[1] or "").encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return (
            record_type,
            page[0],
            refers_to,
            len(payload),
            f"sha256:{hashlib.sha256(payload).hexdigest()}",
            stored_payload,
            None,
        )

    assert_same_rows(
        read_warc(spark, output_dir).drop("file", "offset", "url"),
        [
            *(build_expected_row(page, None) for page in responses),
            *(build_expected_row(page, -1) for page in revisits),
        ],
    )


def test_skewed_payloads_are_spread_across_write_tasks(spark, tmp_path):
    html_expr = "CASE id % 3 WHEN 0 THEN repeat('x', 100) WHEN 1 THEN NULL ELSE repeat(string(id), 100) || id END AS html"
    pages_df = spark.range(30_000).selectExpr(
        "id AS page_id", "'http://example.com/' AS url", html_expr
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        files = write_warc(pages_df, str(tmp_path)).collect()
    assert max(file.records for file in files) < 7_500
    type_counts_df = (
        read_warc(spark, str(tmp_path)).groupBy("record_type", "refers_to").count()
    )
    assert_same_rows(
        type_counts_df, [("response", None, 20_001), ("revisit", 0, 9_999)]
    )


def test_empty_table_round_trips(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert_same_rows(read_warc(spark, str(tmp_path)), [])


def test_reads_base32_digests_and_folded_headers_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    template = b"WARC/1.0\r\nwarc-payload-digest:\r\n sha1:%b\r\ncontent-length: 4\r\n\r\n%b\r\n\r\n"
    payload, error = read_payloads(
        gzip.compress(template % (digest, b"body"))
        + gzip.compress(template % (digest, b"bony"))
    )
    assert payload == b"body" and isinstance(error, WarcError)


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (make_modified_member(b"good", b"gold"), "digest does not match"),
        (make_modified_member(b"Length: 4", b"Length: 3"), "not as long"),
        (make_modified_member(b"Length: 4", b"Length: 5"), "not as long"),
        (make_modified_member(b"Length: 4", b"Length: x"), "not a WARC header"),
        (VALID_MEMBER[:-8] + bytes(8), "damaged gzip member"),
        (b"no gzip at all", "damaged gzip member"),
    ],
    ids=["changed", "longer", "shorter", "no length", "checksum", "junk"],
)
def test_reader_resumes_after_corrupt_record(damaged, reason):
    before, error, after = read_payloads(VALID_MEMBER + damaged + VALID_MEMBER)
    assert before == after == b"good" and reason in str(error)


def test_truncated_file_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_MEMBER + VALID_MEMBER[:-20])
    assert_same_rows(
        read_warc(spark, str(tmp_path), strict=False).select("offset", "error"),
        [(0, None), (len(VALID_MEMBER), "the file ends within a gzip member")],
    )
    with pytest.raises(PythonException, match="ends within"):
        read_warc(spark, str(tmp_path)).collect()


def test_report_matches_reference_sql(spark, sample_data):
    assert_same_rows(
        queries.archived_pages(spark, sample_data),
        run_reference_query(queries.ARCHIVED_PAGES_SQL, sample_data),
    )
