"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_FORMAT = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_READ_BYTES = 8192


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else f"urn:page:{page_id}"


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {url} {digest} {date}').urn}>"


def build_record(page: Mapping[str, Any], date: str, compress: bool) -> bytes:
    """Serialize a page as a revisit record if ``first_id`` is set, otherwise as a response record.

    A revisit record omits the payload but keeps the HTTP header, including the payload length.
    """
    digest = _base32(page["sha1"])
    is_revisit = page["first_id"] is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (page["size"], page["payload"] or b"")
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["first_id"], page["first_url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(
                page["first_id"], page["first_url"]
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["first_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSIONS[-1], header.encode(), b"\r\n", block, _BLANK_LINE])
    return zlib.compress(record, level=3, wbits=_GZIP_FORMAT) if compress else record


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Read headers up to a blank line, keyed by lowercase name. Return None on a malformed line."""
    fields: dict[str, str] = {}
    name = None
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".strip()
            )
        else:
            return None
    return fields


def _parse_int_header(fields: Mapping[str, str] | None, name: str) -> int | None:
    value = (fields or {}).get(name, "")
    return int(value) if re.fullmatch("-?[0-9]{1,19}", value) else None


def _find_plain_record_end(stream: BinaryIO, file_size: int) -> int | None:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    length = _parse_int_header(_read_headers(stream), "content-length")
    if length is None or not 0 <= length <= file_size - stream.tell():
        return None
    stream.seek(length, io.SEEK_CUR)
    return stream.tell() if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _find_gzip_member_end(stream: BinaryIO) -> int | None:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    prefix = b""
    while not decompressor.eof:
        data = stream.read(_READ_BYTES)
        try:
            prefix = (prefix + decompressor.decompress(data))[: len(PLAIN_MAGIC)]
        except zlib.error:
            return None
        if not data or not PLAIN_MAGIC.startswith(prefix):
            return None
    return (
        stream.tell() - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None
    )


def find_next_record_offset(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the next record's offset, or None if no valid record starts at ``offset``."""
    stream.seek(offset)
    return (
        _find_gzip_member_end(stream)
        if compressed
        else _find_plain_record_end(stream, file_size)
    )


def parse_record(data: bytes, compressed: bool) -> dict[str, Any]:
    """Parse a record into columns. Payload size and digest are computed, except for revisits."""
    record = zlib.decompress(data, _GZIP_FORMAT) if compressed else data
    stream = io.BytesIO(record)
    stream.readline()
    fields = _read_headers(stream)
    block = record[stream.tell() : -len(_BLANK_LINE)]
    if len(block) != _parse_int_header(fields, "content-length"):
        raise ValueError("a gzip member must hold exactly one record")
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    size = len(payload)
    digest = _base32(hashlib.sha1(payload).digest())
    if fields.get("warc-type") == "revisit":
        length_match = re.search(rb"(?im)^content-length: *([0-9]{1,18})", http_header)
        size = length_match and int(length_match[1])
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int_header(fields, "page-id"),
        "refers_to": _parse_int_header(fields, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
