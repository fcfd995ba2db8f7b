"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import codecs
import hashlib
import re
import zlib
from base64 import b32encode
from dataclasses import dataclass

RECORD_TERMINATOR = b"\r\n\r\n"

# Compressed payloads are rejected if their decompressed size exceeds this limit.
MAX_PAYLOAD_BYTES = 2**28

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FIELD = re.compile(r"^([^:\s][^:\r\n]*):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_LINE_FOLDING = re.compile(r"[\r\n]\s*")
_STATUS_LINE = re.compile(r"HTTP/\S+\s+([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,16})(?:;[^\n]*|[ \r]*)\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        header, *body = _BLANK_LINE.split(raw, maxsplit=1)
        first_line, _, lines = header.decode(errors="replace").partition("\n")
        fields = [
            (name, _LINE_FOLDING.sub(" ", value.strip()))
            for name, value in _HEADER_FIELD.findall(lines)
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the value of the first header with this name (case-insensitive), or None."""
        name = name.lower()
        return next((value for key, value in self.fields if key.lower() == name), None)


def parse_record(raw: bytes | None) -> Message:
    """Parse a WARC record, trimming its body to exactly the content block."""
    record = Message.parse(raw or b"")
    length = parse_content_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("record is cut short")
    return Message(record.first_line, record.fields, record.body[:length])


def parse_content_length(record: Message) -> int:
    """Return the content block length declared in the record's header."""
    length = record.get("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        raise MalformedRecordError("not a WARC record")
    return int(length)


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty header fields and adding Content-Length."""
    lines = (f"{name}: {value}\r\n" for name, value in fields.items() if value)
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join((header.encode(), block, RECORD_TERMINATOR))


def compute_digest(content: bytes) -> str:
    """Return a digest in the conventional WARC format: Base32-encoded SHA-1."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def is_digest_mismatch(digest: str | None, content: bytes) -> bool:
    """Return whether a hex or Base32 digest does not match the content.

    A missing digest or an unknown algorithm does not count as a mismatch.
    """
    algorithm, _, expected = (digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != b32encode(actual).decode().lower().rstrip("=")


def parse_status_code(response: Message) -> int:
    match = _STATUS_LINE.match(response.first_line)
    if not match:
        raise MalformedRecordError("not an HTTP response")
    return int(match[1])


def extract_payload(response: Message) -> bytes:
    """Return the body with chunked transfer encoding removed.

    Some crawlers store an already de-chunked body but keep the Transfer-Encoding header.
    """
    body, position, chunks = response.body, 0, []
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return body
    while position < len(body) and (size_match := _CHUNK_SIZE.match(body, position)):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def decode_payload(response: Message) -> str:
    """Decompress the payload and decode it using its BOM, Content-Type or in-document charset."""
    content = _decompress_payload(
        extract_payload(response), (response.get("Content-Encoding") or "").lower()
    )
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    # HTML requires the charset declaration to appear within the first 1,024 bytes.
    declared_charsets = _CHARSET.findall(
        f"{response.get('Content-Type')} ".encode() + content[:1024]
    )
    for charset in (*bom_charsets, *map(bytes.decode, declared_charsets)):
        try:
            codec = codecs.lookup(charset).name
            # Treat ASCII and ISO-8859-1 as Windows-1252, as browsers do.
            text = content.decode(
                "cp1252" if codec in ("ascii", "iso8859-1") else codec, "replace"
            )
            return text if codec == "utf-8" else text.encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecordError("content encoding is not supported")
    # Try a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            content = zlib.decompressobj(wbits).decompress(
                payload, MAX_PAYLOAD_BYTES + 1
            )
        except zlib.error:
            continue
        if len(content) > MAX_PAYLOAD_BYTES:
            raise MalformedRecordError("payload unpacks to too many bytes")
        return content
    raise MalformedRecordError("payload cannot be unpacked")
