"""Write deduplicated WARC archives and resolve their revisit records.

Among captures with the same payload, only the first is stored in full, as a *response*. The others
become *revisit* records that refer to it. Both writing and resolving shuffle headers by payload
digest after a map-side aggregation to one row per digest and task, so even a payload captured a
billion times does not become a hot key.

A *capture* has ``page_id``, ``url``, ``captured_at``, ``http_head`` and ``payload`` (the last two
are binary).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    format_string,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    timestamp_seconds,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seismark.llm.batches import select_with_id, in_small_batches, slice_batches, utf8
from seismark.llm.warc_records import (
    build_gzip_record,
    digest,
    encode_header_uri,
    parse_archive,
    split_http_response,
)
from seismark.operators.materialize import prepare_join_side, materialize
from seismark.sources import files

RECORDS_PER_ARCHIVE = 10_000
COMPRESSION_LEVEL = 3

PAGE_ID_HEADER = "Seismark-Page-ID"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 4 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert pages to HTTP 200 captures with the UTF-8 encoded ``html`` as the payload."""
    payload = utf8(col("html"))
    head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    captures = select_with_id(
        pages, "page_id", url=col("url").cast("string"), payload=payload
    )
    return captures.withColumns(
        {
            "captured_at": lit(captured_at),
            "http_head": format_string(head_template, length("payload")).cast("binary"),
        }
    )


@in_small_batches
def write_archives(
    captures: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per capture, with new WARC headers, to ``*.warc.gz`` in a new directory.

    The earliest capture of each payload becomes the response, with ties broken by the smallest
    ``page_id``. Payloads under ``min_payload_bytes`` are always stored in full. A null payload
    defaults to empty, a null timestamp to the Unix epoch and a null URL to ``about:blank``.
    Duplicate input rows are written as duplicate records.
    """
    spark = captures.sparkSession
    captures = select_with_id(
        captures,
        "page_id",
        url=coalesce(make_valid_utf8("url"), lit("about:blank")),
        captured_at=coalesce("captured_at", timestamp_seconds(lit(0))),
        http_head=coalesce("http_head", lit(b"")),
        text=coalesce("payload", lit(b"")),
    ).withColumn("digest", unhex(sha1("text")))

    annotated = captures.join(
        _find_revisits(captures, min_payload_bytes),
        ["page_id", "captured_at", "digest"],
        "left",
    )
    # Spark's built-in writer commits the files, so task retries leave no duplicates. The line
    # separator restores the trailing zero byte stripped from each record.
    writer = (
        annotated.mapInArrow(_serialize_batches, "record binary")
        .selectExpr("string(record)")
        .write
    )
    writer.option("maxRecordsPerFile", records_per_archive).text(
        path, "none", lineSep="\0"
    )
    for name in files.list_dir(spark, path):
        if name.endswith(".txt"):
            files.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in a directory, one row per record.

    The result has the capture columns plus ``record_type``, ``record_id``, ``refers_to_record``,
    ``payload_digest`` and ``payload_bytes``. Revisits keep their declared digest and have no
    payload; digests of other records are computed. Each task holds one compressed archive in
    memory, which must be smaller than 2 GB, plus a few megabytes of parsed records.
    """
    archives = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return (
        archives.select("content")
        .mapInArrow(_parse_archive_batches, from_arrow_schema(_RECORDS_SCHEMA))
        .withColumn("page_id", col("page_id").try_cast("long"))
        .withColumn("captured_at", col("captured_at").try_cast("timestamp"))
    )


@in_small_batches
def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit headers, with each revisit joined to its original response.

    Each revisit gets ``payload_bytes`` and an ``original`` struct with the timestamp, page id, URL
    and record id of the earliest response with the same digest. Both are null if there is no match.
    """
    capture_records = records.where("record_type IN ('response', 'revisit')")
    headers = materialize(capture_records.drop("http_head", "payload"))
    responses, revisits = _split_by_record_type(headers)
    originals = responses.groupBy("payload_digest").agg(
        F.min("payload_bytes").alias("payload_bytes"),
        expr("min((captured_at, page_id, url, record_id)) AS original"),
    )
    # Materialize the aggregate so the join can split the skewed revisit partition of a hot digest.
    originals = materialize(originals).hint("merge")
    resolved = revisits.drop("payload_bytes").join(originals, "payload_digest", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def restore_payloads(records: DataFrame) -> DataFrame:
    """Return responses and revisits as full captures; unmatched revisits have a null payload.

    Pass the result to :func:`write_archives` to deduplicate across crawls. Records from other
    crawlers get a hash of their record id as ``page_id``.
    """
    responses, revisits = _split_by_record_type(records)
    revisit_digests = prepare_join_side(
        revisits.select("payload_digest").distinct(), lit(96)
    )
    payloads = (
        responses.join(revisit_digests, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(first("payload").alias("payload"))
    )
    payloads = prepare_join_side(payloads, length("payload") + 96)
    restored = revisits.drop("payload").join(payloads, "payload_digest", "left")
    page_id = coalesce("page_id", xxhash64("record_id")).alias("page_id")
    return responses.unionByName(restored).select(
        page_id, "url", "captured_at", "http_head", "payload"
    )


def _split_by_record_type(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    return records.where("record_type = 'response'"), records.where(
        "record_type = 'revisit'"
    )


def _find_revisits(captures: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return the captures with a duplicate payload, each with its ``original`` capture."""
    eligible = captures.where(length("text") >= min_payload_bytes)
    headers = materialize(eligible.select("digest", "captured_at", "page_id", "url"))
    originals = headers.groupBy("digest").agg(
        expr("min((captured_at, page_id, url)) AS original"),
        count("*").alias("captures"),
    )
    row_bytes = octet_length("original.url") + 160
    revisits = (
        headers.join(
            prepare_join_side(originals.where("captures > 1"), row_bytes), "digest"
        )
        .where("page_id != original.page_id OR captured_at != original.captured_at")
        .select("page_id", "captured_at", "digest", "original")
        .distinct()
    )
    return prepare_join_side(revisits, row_bytes)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _BATCH_BYTES):
        records = [_serialize_record(capture)[:-1] for capture in batch.to_pylist()]
        yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _serialize_record(capture: dict) -> bytes:
    payload_digest = digest(capture["text"])
    original = capture["original"]

    def format_identifiers(row: dict) -> tuple[str, str, str]:
        utc_time = (
            row["captured_at"].replace(tzinfo=None) - row["captured_at"].utcoffset()
        )
        record_key = f"{row['page_id']} {utc_time} {payload_digest}"
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
        return record_id, encode_header_uri(row["url"]), f"{utc_time.isoformat()}Z"

    is_http = bool(capture["http_head"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                format_identifiers(capture),
            )
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        PAGE_ID_HEADER: capture["page_id"],
        "Content-Type": "application/http; msgtype=response" if is_http else None,
    }
    if not original:
        return build_gzip_record(
            headers, capture["http_head"] + capture["text"], COMPRESSION_LEVEL
        )
    ref_headers = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
    headers |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        **dict(zip(ref_headers, format_identifiers(original))),
    }
    return build_gzip_record(headers, capture["http_head"], COMPRESSION_LEVEL)


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content in (archive for batch in batches for archive in batch["content"]):
        for headers, block in parse_archive(content.as_py()):
            rows.append(_row(headers, block))
            if (buffered_bytes := buffered_bytes + len(block) + 512) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _row(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, payload = split_http_response(block) if is_http else (b"", block)
    row = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": headers.get(PAGE_ID_HEADER.lower()),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": headers.get("warc-date"),
        "http_head": http_head,
    }
    if row["record_type"] == "revisit":
        declared_digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
        return row | {"payload_digest": declared_digest.upper() or None}
    return row | {
        "payload_digest": digest(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }
