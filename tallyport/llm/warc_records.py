"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Deflate expands by at most about 1000x, so this also bounds the decompressed size of a chunk.
_CHUNK_BYTES = 16 * 2**10


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or digests."""


def build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def build_gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, adding its block digest and content length."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    return zlib.compress(
        build_header("WARC/1.1", fields) + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield an archive's records in order, holding one in memory at a time.

    A corrupt record has only its location and an ``error``. Reading resumes at the next member.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_CHUNK_BYTES):
        try:
            content, pending = _decompress_member(stream, pending, max_record_bytes)
            end = stream.tell() - len(pending)
            record = _parse_record(content)
        except CorruptRecordError as error:
            record = {"error": str(error)}
        except zlib.error as error:
            record = {"error": f"broken gzip member: {error}"}
            end, pending = _seek_member(stream, offset + 1), b""
        yield {"offset": offset, "stored_bytes": end - offset, **record}
        offset = end


def _decompress_member(
    stream: BinaryIO, chunk: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Decompress the gzip member that starts with ``chunk``.

    Returns its content (None if it exceeds ``max_bytes``) and any bytes read past its end.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    n_bytes = 0
    while chunk:
        part = decompressor.decompress(chunk)
        if (n_bytes := n_bytes + len(part)) <= max_bytes:
            parts.append(part)
        if decompressor.eof:
            return (
                b"".join(parts) if n_bytes <= max_bytes else None
            ), decompressor.unused_data
        chunk = stream.read(_CHUNK_BYTES)
    raise zlib.error("the file ends inside it")


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number, or to EOF, and return the new offset."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_CHUNK_BYTES)
        if (magic_pos := chunk.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(offset + magic_pos)
        if len(chunk) < _CHUNK_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line, lowercasing names. Duplicates keep the last value."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _parse_record(content: bytes | None) -> dict:
    if content is None:
        raise CorruptRecordError("larger than max_record_bytes")
    header, _, body = content.partition(_BLANK_LINE)
    if not header.startswith(b"WARC/1."):
        raise CorruptRecordError("not a WARC record")
    fields = _parse_header_fields(header)
    block = body[: -len(_BLANK_LINE)]
    expected_length = fields.get("content-length", "none").lstrip("0") or "0"
    if expected_length != str(len(block)) or not body.endswith(_BLANK_LINE):
        raise CorruptRecordError("Content-Length doesn't frame the block")
    _verify_digest(fields, "warc-block-digest", block)
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    # Skip revisit, segmented and truncated records, whose digest refers to the full payload.
    is_partial = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if fields.get("warc-type") != "revisit" and not is_partial:
        _verify_digest(fields, "warc-payload-digest", payload)
    return {
        "headers": fields,
        "http_headers": _parse_header_fields(http_header),
        "payload": payload,
    }


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify ``content`` against the hex or Base32 digest in field ``name``, if present."""
    if name not in fields:
        return
    algorithm, _, expected = fields[name].lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"{name} has an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != _encode_base32(digest):
        raise CorruptRecordError(f"{name} doesn't match")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
