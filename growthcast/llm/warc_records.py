"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
from typing import NamedTuple
from urllib.parse import quote

_ID_PREFIX = "<urn:page:"
_HEADER_TERMINATOR = b"\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# URI reserved characters, plus the percent sign used for escaping.
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"

RECORD_SCHEMA = (
    "page_id BIGINT, payload_bytes BIGINT, payload_digest STRING, record_type STRING, "
    "refers_to BIGINT, record_id STRING, url STRING, payload BINARY"
)


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has no payload, but reports the original's size and digest."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    record_id: str
    url: str
    payload: bytes | None


def record_id(page_id: int | None) -> str:
    return f"{_ID_PREFIX}{'none' if page_id is None else page_id}>"


def _parse_page_id(warc_id: str) -> int | None:
    return None if warc_id == record_id(None) else int(warc_id[len(_ID_PREFIX) : -1])


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _parse_header(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    """Parse the header at `offset` and return its fields and the offset of the body."""
    end = data.index(_HEADER_TERMINATOR, offset)
    lines = data[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_HEADER_TERMINATOR)


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    warc_date: str,
) -> bytes:
    """Serialize a response, or a revisit if `original_id` identifies a page with the same payload."""
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields)
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original_id),
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def parse_record(data: bytes, offset: int = 0) -> WarcRecord:
    """Parse the record at `offset`. Raises ValueError if there is none or its payload is corrupt."""
    if not data.startswith(b"WARC/1.", offset):
        raise ValueError(f"No WARC record starts at offset {offset}")
    fields, block_start = _parse_header(data, offset)
    http_fields, payload_start = _parse_header(data, block_start)
    warc_id = fields["WARC-Record-ID"]
    size = int(http_fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = original_id = None
    if fields["WARC-Type"] == "revisit":
        original_id = _parse_page_id(fields["WARC-Refers-To"])
    else:
        payload = data[payload_start : block_start + int(fields["Content-Length"])]
        if (len(payload), _payload_digest(payload)) != (size, digest):
            raise ValueError(f"The payload of {warc_id} does not match its digest")
    record_type = fields["WARC-Type"]
    url = fields["WARC-Target-URI"]
    return WarcRecord(
        _parse_page_id(warc_id),
        size,
        digest,
        record_type,
        original_id,
        warc_id,
        url,
        payload,
    )
