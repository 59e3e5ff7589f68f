"""Byte-level serialization, validation and recovery of WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
DECOMPRESS_CHUNK_BYTES = 16 << 10
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE_PATTERN = rb"WARC/1\.[01]\r\n"
RECORD_START_PATTERN = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE_PATTERN)
FIELD_LINE_PATTERN = rb"(?:[\w.-]+:|[ \t])[^\r\n]*\r\n"
PLAIN_LINES_PATTERN = rb"(?:%b(?<!%b))*" % (FIELD_LINE_PATTERN, VERSION_LINE_PATTERN)
# Only a header's two URI fields can end like a version line. Stopping at a third match keeps the
# scan linear across consecutive truncated headers.
FIELD_LINES_PATTERN = rb"%b(?:%b(?<=%b)%b){0,2}" % (
    PLAIN_LINES_PATTERN,
    FIELD_LINE_PATTERN,
    VERSION_LINE_PATTERN,
    PLAIN_LINES_PATTERN,
)
HEADER_PATTERN = re.compile(
    rb"%b(%b)\r\n" % (VERSION_LINE_PATTERN, FIELD_LINES_PATTERN)
)
LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
HTTP_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\r\ncontent-length: *(\d{1,18})\r\n")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset are not a valid record."""


def build_page_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record if the payload duplicates ``original``'s."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%b" % (
        len(payload),
        b"" if original else payload,
    )
    digest = _sha1_base32(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + BLANK_LINE


def compress_record(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The last byte is the most significant byte of the uncompressed size. It becomes nonzero at
    16 MiB, in which case an empty gzip member is appended.
    """
    compressor = zlib.compressobj(wbits=GZIP_WBITS)
    member = compressor.compress(record) + compressor.flush()
    return member if member[-1] == 0 else member + compress_record(b"")


def recover_records(data: memoryview, max_member_bytes: int | None) -> Iterator[dict]:
    """Yield valid records and gaps in order, decompressing only if ``max_member_bytes`` is set."""
    offset, gap = 0, None
    while offset < len(data):
        try:
            if (
                max_member_bytes
                and data[offset : offset + len(GZIP_MAGIC)] == GZIP_MAGIC
            ):
                content, end = _decompress_member(data, offset, max_member_bytes)
                entries = recover_records(memoryview(content), None)
            else:
                record, end = _parse_record(data, offset)
                entries = [record]
        except CorruptRecordError as error:
            gap = gap or {"offset": offset, "problem": str(error)}
            next_match = RECORD_START_PATTERN.search(data, offset + 1)
            offset = next_match.start() if next_match else len(data)
            continue
        if gap:
            yield gap | {"length": offset - gap["offset"]}
        yield from (
            entry | {"offset": offset, "length": end - offset} for entry in entries
        )
        offset, gap = end, None
    if gap:
        yield gap | {"length": offset - gap["offset"]}


def _decompress_member(
    data: memoryview, offset: int, max_bytes: int
) -> tuple[bytearray, int]:
    """Decompress the gzip member at ``offset`` and return its content and end offset."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := data[offset : offset + DECOMPRESS_CHUNK_BYTES]):
            raise CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized gzip member")
        offset += len(chunk)
    return content, offset - len(decompressor.unused_data)


def _parse_record(data: memoryview, offset: int) -> tuple[dict, int]:
    """Parse the uncompressed record at ``offset`` and return it with its end offset."""
    if not (header_match := HEADER_PATTERN.match(data, offset)):
        raise CorruptRecordError("no record header")
    lines = LINE_FOLDING_PATTERN.sub(
        " ", header_match[1].decode(errors="replace")
    ).split("\r\n")
    pairs = [
        (name.lower(), value.strip())
        for name, _, value in (x.partition(":") for x in lines)
    ]
    if sum(name in REQUIRED_HEADERS for name, _ in pairs) > len(REQUIRED_HEADERS):
        raise CorruptRecordError("header runs into the next record")
    headers = dict(pairs)
    length = _parse_int(headers.get("content-length"))
    if not all(map(headers.get, REQUIRED_HEADERS)) or length is None or length < 0:
        raise CorruptRecordError("incomplete record header")
    end = header_match.end() + length
    if data[end : end + len(BLANK_LINE)] != BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    payload = block = bytes(data[header_match.end() : end])
    record_type = headers["warc-type"]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif record_type == "response" and "warc-truncated" not in headers:
        _check_digest(headers.get("warc-payload-digest", ""), payload)

    if record_type == "revisit":
        algorithm, _, digest = (
            headers.get("warc-payload-digest", "").upper().partition(":")
        )
        length_match = HTTP_CONTENT_LENGTH_PATTERN.search(block)
        digest = digest if algorithm == "SHA1" else None
        payload = None
        size = int(length_match[1]) if length_match else None
    else:
        digest, size = _sha1_base32(payload), len(payload)
    record = {
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "page_id": _parse_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }
    return record, end + len(BLANK_LINE)


def _check_digest(expected_digest: str, content: bytes) -> None:
    algorithm, _, value = expected_digest.upper().partition(":")
    if algorithm in ("MD5", "SHA1", "SHA256", "SHA512"):
        digest = hashlib.new(algorithm.lower(), content).digest()
        encodings = (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )
        if value.rstrip("=") not in encodings:
            raise CorruptRecordError("digest mismatch")


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_uri(url: bytes | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int | None, url: bytes | None, digest: str, date: str) -> str:
    """Build a deterministic ID so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_uri(url)} {page_id} {digest} {date}').urn}>"
