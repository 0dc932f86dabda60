"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_SCAN_BYTES = 2**16
_BASE32_SHA1 = re.compile("sha1:([A-Z2-7]{32})")
# Standard profile URI for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that need no percent-encoding in a URI.
_URI_SAFE_CHARS = "-._~:/?#[]@!$&'()*+,;=%"


class DamagedRecordError(ValueError):
    """Raised when a record is truncated, corrupt or not the expected record."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in Base32, the conventional web archive encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str, level: int) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: flatledger\r\nformat: WARC File Format 1.1\r\n", level
    )


def build_page_record(
    page: dict, digest: str, record_key: str, date: str, level: int
) -> bytes:
    """Build a response record, or a revisit with no payload if the page has an ``original``.

    Both include the HTTP header with the payload length. ``record_key`` makes the record ID unique.
    """
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(record_key),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_gzip_member(
        headers,
        _format_header("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
        level,
    )


def iter_gzip_members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(offset, length, content)`` for each gzip member, buffering one member at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(_SCAN_BYTES)):
                raise DamagedRecordError(f"The record at {offset} is cut off")
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield offset, length, b"".join(parts)
        offset += length


def decompress_member(member: bytes) -> bytes:
    """Decompress a single gzip member."""
    try:
        return zlib.decompress(member, _GZIP_WBITS)
    except zlib.error as error:
        raise DamagedRecordError(str(error)) from error


def parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit, validating its length and any SHA-1; other types return None."""
    headers, body = _parse_message(record)
    length = _parse_int_field(headers, "content-length")
    record_type = headers.get("warc-type")
    if not record.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise DamagedRecordError("A gzip member does not hold exactly one record")
    if record_type not in (RESPONSE, REVISIT):
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_message(body[:length]) if is_http else ({}, body[:length])
    )
    header_digest = _BASE32_SHA1.fullmatch(headers.get("warc-payload-digest", ""))
    if record_type == REVISIT:
        payload = None
        size = _parse_int_field(http_headers, "content-length")
        digest = header_digest and header_digest[1]
    else:
        size = len(payload)
        digest = payload_digest(payload)
    if header_digest and header_digest[1] != digest:
        raise DamagedRecordError(
            f"{headers.get('warc-record-id')} has the wrong digest"
        )
    return {
        "page_id": _parse_int_field(headers, "page-id"),
        "url": headers.get("warc-target-uri", "").strip("<>"),
        "record_type": record_type,
        "refers_to": _parse_int_field(headers, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(record_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], _URI_SAFE_CHARS) if page["url"] else "about:blank"


def _format_header(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _build_gzip_member(headers: dict, block: bytes, level: int) -> bytes:
    header_bytes = _format_header("WARC/1.1", headers | {"Content-Length": len(block)})
    return zlib.compress(header_bytes + block + _BLANK_LINE, level, _GZIP_WBITS)


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int_field(headers: dict[str, str], name: str) -> int | None:
    text = headers.get(name, "")
    return int(text) if text.removeprefix("-").isdecimal() else None
