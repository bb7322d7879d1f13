"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Values defined by the WARC standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31


class Capture(NamedTuple):
    """The id and URL of a captured page."""

    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the target URI, percent-encoded to visible ASCII to prevent header injection."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, omitting timestamp and file name for determinism."""
    return zlib.compress(record, level, _GZIP_FORMAT)


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: crossgrain\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture,
    duplicate_index: int,
    date: str,
    sha1: bytes,
    payload_bytes: int,
    content: bytes | Capture,
) -> bytes:
    """Build a response record if ``content`` is a payload, or a revisit if it is a ``Capture``.

    ``duplicate_index`` counts earlier records with the same capture and payload to keep ids unique.
    """
    refers_to = content if isinstance(content, Capture) else None
    digest = base64.b32encode(sha1).decode()
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(*capture, digest, date, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture.page_id,
        "Content-Type": _HTTP_RESPONSE,
    }
    if refers_to:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*refers_to, digest, date, 0),
            "WARC-Refers-To-Target-URI": refers_to.target(),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": refers_to.page_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _build_record(
        headers,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if refers_to else content),
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream; raise ``ValueError`` if corrupt."""
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version_line[:20]!r}")
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["content-length"]))
        record_id = headers["warc-record-id"]
        record_type = headers["warc-type"]
        is_complete = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        if (
            not is_complete
            or headers["warc-block-digest"] != f"sha1:{sha1_base32(block)}"
        ):
            raise ValueError(f"record {record_id} is damaged")
        if record_type == "warcinfo":
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if record_type == "response" and sha1_base32(payload) != digest:
            raise ValueError(f"the payload of record {record_id} is damaged")
        yield {
            "page_id": _parse_optional_int(headers.get("warc-page-id")),
            "target_uri": headers["warc-target-uri"],
            "record_id": record_id,
            "record_type": record_type,
            "payload_bytes": int(
                _fields(http_headers.split(b"\r\n")[1:])["content-length"]
            ),
            "payload_digest": digest,
            "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
            "refers_to_record": headers.get("warc-refers-to"),
            "payload": payload if record_type == "response" else None,
        }


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _build_record(headers: dict, block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    return _encode_headers(_VERSION, headers | block_headers) + block + _BLANK_LINE


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
