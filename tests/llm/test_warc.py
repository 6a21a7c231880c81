"""Test WARC round trips, the on-disk format, and handling of third-party or corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from seismark.llm import warc, warc_records
from seismark.operators.materialize import BROADCAST_BYTES_CONF
from tests.llm.corpus import EDGE_CASE_TEXTS, pages, collect_sorted_rows

CRAWL_TIME = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)

# Synthetic pages, including a body that looks like a WARC record and a URL with an injected header.
ROWS = [
    *(
        (100 + i, f"https://example.org/{i}", text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((i, f"https://example.org/copy/{i}", "<p>same</p>") for i in range(60, 9, -1)),
    (1, None, "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"),
    (2, "https://example.org/a b\r\nWARC-Type: revisit", "HTTP/1.1 200 OK\r\n\r\nbody"),
    (20, "https://example.org/copy/20", "<p>same</p>"),
]


def expected_records(min_bytes):
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = min(
            other_id for other_id, _, text in ROWS if (text or "") == (html or "")
        )
        is_revisit = original_id != page_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_original = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_original


@pytest.mark.parametrize(
    ("min_bytes", "broadcast_bytes"), [(0, 2**27), (11, 0), (12, 2**27)]
)
def test_revisits_reference_first_page_and_payloads_round_trip(
    spark, tmp_path, set_conf, min_bytes, broadcast_bytes
):
    set_conf(BROADCAST_BYTES_CONF, broadcast_bytes)
    captures = warc.pages_to_captures(
        pages(spark, [*ROWS, (None, "x", "no id")]), CRAWL_TIME
    )
    warc.write_archives(captures, str(tmp_path / "out"), min_bytes)
    records = warc.read_archives(spark, str(tmp_path / "out"))

    resolved = warc.resolve_revisits(records)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id",
    )
    assert collect_sorted_rows(resolved, *columns) == sorted(
        expected_records(min_bytes)
    )
    assert resolved.filter("NOT refers_to_record <=> original.record_id").count() == 0
    columns = "page_id", "captured_at", "http_head", "payload"
    assert collect_sorted_rows(
        warc.restore_payloads(records), *columns
    ) == collect_sorted_rows(captures, *columns)


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    rows = [(1, "https://example.org/1", "é"), (2, "https://example.org/2", "é")]
    warc.write_archives(
        warc.pages_to_captures(pages(spark, rows).coalesce(1), CRAWL_TIME),
        f"{tmp_path}/out",
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    response = decompressor.decompress(archive.read_bytes())
    revisit = gzip.decompress(decompressor.unused_data)

    assert response.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert response.endswith("Content-Length: 2\r\n\r\né\r\n\r\n".encode())
    assert b"WARC-Date: 2024-05-01T12:00:00Z\r\n" in response
    assert b"WARC-Refers-To-Target-URI: https://example.org/1\r\n" in revisit
    assert (
        warc.IDENTICAL_PAYLOAD_PROFILE.encode() in revisit
        and "é".encode() not in revisit
    )


def make_third_party_record(record_type, record_number, day, body, extra_headers=b""):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    block = b"HTTP/1.0 200 OK\n\n" + body
    return (
        b"WARC/1.0\r\nwarc-type: %b\r\nWARC-Record-ID: <urn:x:%d>\r\n"
        b"WARC-Target-URI:\r\n <http://example.org/%d>\r\nWARC-Date: 2020-01-%02dT00:00:00Z\r\n"
        b"Content-Type: application/http\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
    ) % (
        record_type,
        record_number,
        record_number,
        day,
        extra_headers,
        len(block),
        block,
    )


def test_deduplication_across_crawls_keeps_earliest_capture(spark, tmp_path):
    (source_dir := tmp_path / "crawls").mkdir()
    digest_header = (
        b"WARC-Payload-Digest: sha1:%b\r\n" % warc_records.digest(b"one").encode()
    )
    later_crawl = make_third_party_record(
        b"response", 1, 9, b"one"
    ) + make_third_party_record(b"revisit", 2, 10, b"", digest_header)
    orphan_revisit = make_third_party_record(
        b"revisit", 5, 3, b"", b"WARC-Payload-Digest: sha1:GONE\r\n"
    )
    earlier_crawl = make_third_party_record(
        b"request", 3, 2, b""
    ) + make_third_party_record(b"response", 4, 2, b"one")
    (source_dir / "later.warc").write_bytes(later_crawl + orphan_revisit)
    (source_dir / "earlier.warc.gz").write_bytes(gzip.compress(earlier_crawl))

    records = warc.read_archives(spark, str(source_dir))
    unresolved = warc.resolve_revisits(records).filter("payload_bytes IS NULL")
    assert collect_sorted_rows(unresolved, "record_id", "original") == [
        ("<urn:x:5>", None)
    ]
    warc.write_archives(
        warc.restore_payloads(records).dropna(subset="payload"), f"{tmp_path}/out"
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out"))
    assert collect_sorted_rows(
        resolved.selectExpr("right(url, 1)", "record_type", "right(original.url, 1)")
    ) == [
        ("1", "revisit", "4"),
        ("2", "revisit", "4"),
        ("4", "response", None),
    ]


def test_large_record_ends_with_zero_byte():
    block = bytes(40_000_000)
    record = warc_records.build_gzip_record({"WARC-Type": "resource"}, block, 1)
    assert record[-1] == 0
    assert [parsed_block for _, parsed_block in warc_records.parse_archive(record)] == [
        block
    ]


@pytest.mark.parametrize(
    "damaged", [make_third_party_record(b"response", 1, 1, b"body")[:-8], b"<html>"]
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(warc_records.parse_archive(damaged))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archives(
        warc.pages_to_captures(pages(spark, []), CRAWL_TIME), f"{tmp_path}/out"
    )
    assert (
        warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out")).collect()
        == []
    )
