"""Serialize and parse WARC 1.1 records, each stored as its own gzip member for random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
COMPRESSION_LEVEL = 4
READ_BYTES = 2**16


class CorruptRecordError(ValueError):
    """Raised when a WARC record is malformed or truncated, or its payload fails the digest check."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters so the URL is valid in a header."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def format_record(page: dict, digest: str, date: str) -> bytes:
    """Serialize a page as a gzipped response, or a revisit with no payload if `refers_to` is set."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page["refers_to"], page["refers_to_url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": encode_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": page["refers_to"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed record. Revisits report the original payload's size and digest."""
    warc_header, _, body = record.partition(BLANK_LINE)
    headers = _parse_headers(warc_header)
    content_length = _parse_int(headers.get("content-length"))
    if (
        not warc_header.startswith(b"WARC/")
        or content_length is None
        or body[content_length:] != BLANK_LINE
    ):
        raise CorruptRecordError(f"not one whole WARC record: {record[:80]!r}")
    http_header, payload = b"", body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)

    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers.get("warc-type") == "revisit":
        payload = None
        digest = declared_digest
        n_bytes = _parse_int(_parse_headers(http_header).get("content-length"))
    else:
        digest = payload_digest(payload)
        n_bytes = len(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest
        ):
            raise CorruptRecordError(
                f"wrong payload in {headers.get('warc-record-id')}"
            )
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "payload_digest": digest,
        "payload_bytes": n_bytes,
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload": payload,
    }


def members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := buffer or archive.read(READ_BYTES)):
                raise CorruptRecordError(
                    f"the archive ends within the record at {offset}"
                )
            chunks.append(decompressor.decompress(data))
            buffer = decompressor.unused_data
            length += len(data) - len(buffer)
        yield offset, length, b"".join(chunks)
        offset += length


def _make_record_id(
    page_id: int | None, url: str | None, digest: str, date: str
) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
