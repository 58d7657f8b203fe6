"""Encode and decode WARC 1.1 records (ISO 28500). Each is gzipped separately so it can be read by byte range."""

import base64
import gzip
import hashlib
import string
import uuid
from typing import Any
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page: dict[str, Any], digest: str, date: str) -> bytes:
    """Encode a page as a ``response`` record, or as a ``revisit`` without a payload if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return gzip.compress(
        _encode_header("WARC/1.1", fields) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def decode_record(gzip_member: bytes) -> dict[str, Any]:
    """Decode a record written by ``encode_record``. Raises ``ValueError`` if the payload doesn't match its digest."""
    fields, body = _split_header(gzip.decompress(gzip_member))
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to,
        "payload": payload if is_response else None,
    }


def _encode_target_uri(page: dict[str, Any]) -> str:
    """Percent-encode everything except visible ASCII in the page's URL to prevent header injection."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict[str, Any], digest: str) -> str:
    name = f"{_encode_target_uri(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
