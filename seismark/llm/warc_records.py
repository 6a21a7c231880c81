"""Serialize WARC 1.1 records (ISO 28500) and parse WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

# Split large records into gzip members under 16 MiB (uncompressed), so each ends in a zero byte.
_MAX_MEMBER_BYTES = (1 << 24) - 1
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>\s]")


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def encode_header_uri(url: str) -> str:
    """Percent-encode the URL characters that are unsafe in a header."""
    return _UNSAFE_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)


def build_gzip_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record, gzipped separately so readers can seek to it. Omits null headers."""
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (fields.encode(), block)
    return b"".join(
        zlib.compress(record[start : start + _MAX_MEMBER_BYTES], level, wbits=31)
        for start in range(0, len(record), _MAX_MEMBER_BYTES)
    )


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in a plain or gzipped archive.

    Header names are lowercased. A corrupt or truncated archive raises an error rather than silently
    dropping records.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        headers, name = {}, ""
        while field := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if field[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {field.strip()}".lstrip()
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip()
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head and payload. A non-HTTP block is treated as all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
    )
    return block[:head_end], block[head_end:]
