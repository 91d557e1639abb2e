"""Serialize and deserialize individual WARC 1.1 records."""

import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

# Maps column names to WARC header fields. Page-ID is an extension field, which other readers ignore.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}
RESPONSE, REVISIT = "response", "revisit"

_REVISIT_FIELDS = {
    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
    "WARC-Truncated": "length",
}
# Placeholder for a null URL, since the format requires a target URI.
_NO_URL = "about:invalid"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a WARC record."""


def encode_record(record: Mapping[str, Any]) -> bytes:
    """Encode a response or revisit as a separate gzip member, so that it can be indexed by archive offset."""
    block = record["http_headers"] + record["payload"]
    header = {field: record[name] for name, field in FIELDS.items()}
    header[FIELDS["url"]] = _encode_url(record["url"])
    if record["record_type"] == REVISIT:
        header |= {
            FIELDS["refers_to_url"]: _encode_url(record["refers_to_url"]),
            **_REVISIT_FIELDS,
        }
    header["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    header["Content-Type"] = (
        "application/http;msgtype=response" if record["http_headers"] else None
    )
    header["Content-Length"] = len(block)
    lines = "".join(
        f"{field}: {value}\r\n" for field, value in header.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=4,
        mtime=0,
    )


def _encode_url(url: str | None) -> str:
    return (
        _NO_URL
        if url is None
        else _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url)
    )


def decode_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield records from an uncompressed archive. Blocks are read by length, so they may contain WARC delimiters."""
    for first_line in stream:
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise MalformedArchiveError(
                f"expected a record but found {first_line[:40]!r}"
            )
        header = _read_header(stream)
        length = header.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise MalformedArchiveError(
                f"record {header.get('warc-record-id')} is cut short"
            )
        record = {name: header.get(field.lower()) for name, field in FIELDS.items()}
        record |= {
            name: None for name in ("url", "refers_to_url") if record[name] == _NO_URL
        }
        record["page_id"] = int(record["page_id"]) if record["page_id"] else None
        payload_start = 0
        if header.get("content-type", "").startswith("application/http"):
            blank_line = _HTTP_HEADER_TERMINATOR.search(block)
            payload_start = blank_line.end() if blank_line else len(block)
        yield record | {
            "http_headers": block[:payload_start],
            "payload": block[payload_start:],
        }


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name. Leading whitespace marks a continuation line."""
    header, name = {}, b""
    while line := stream.readline().rstrip(b"\r\n"):
        if name and line.startswith((b" ", b"\t")):
            header[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            header[name] = value.strip()
    return {
        name.decode("latin-1").lower(): value.strip().decode(errors="replace")
        for name, value in header.items()
    }
