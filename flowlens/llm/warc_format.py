"""Serialize and parse WARC 1.1 files (ISO 28500) with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Chunk sizes for file reads and decompression.
READ_BYTES = 32 << 10
INFLATE_BYTES = 1 << 20
MAX_HEADER_BYTES = 16 << 20

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a record's compression, framing or digest is invalid."""


class WarcRecord(NamedTuple):
    """A parsed record. `offset` is the start of its gzip member; header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload: bytes


def record_bytes(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting null headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


class WarcRecordReader:
    """Single-pass streaming reader that holds one record in memory at a time."""

    def __init__(self, stream: BinaryIO, name: str):
        self._stream, self._name = stream, name
        self._pending, self._n_read = b"", 0

    def __iter__(self) -> Iterator[WarcRecord]:
        while self._has_input():
            offset = self._n_read - len(self._pending)
            try:
                headers, block = _framed(self._member())
                payload = _extract_verified_payload(headers, block)
            except (ValueError, zlib.error) as error:
                raise CorruptArchiveError(
                    f"{self._name}, byte {offset}: {error}"
                ) from error
            yield WarcRecord(offset, headers, payload)

    def _has_input(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(READ_BYTES)
            self._n_read += len(self._pending)
        return bool(self._pending)

    def _member(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self._has_input():
                raise ValueError("the file ends inside a gzip member")
            chunk = decompressor.decompress(self._pending, INFLATE_BYTES)
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk


def _framed(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member into headers and block, using Content-Length to limit decompression."""
    data = bytearray()
    while (header_end := data.find(_BLANK_LINE)) < 0:
        if (chunk := next(chunks, None)) is None or len(data) > MAX_HEADER_BYTES:
            raise ValueError("the header has no end")
        data += chunk
    headers = _parse_headers(data[:header_end].decode(errors="replace"))
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while (
        len(data) <= end + len(_BLANK_LINE)
        and (chunk := next(chunks, None)) is not None
    ):
        data += chunk
    if data[end:] != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")
    return headers, bytes(memoryview(data)[start:end])


def _parse_headers(text: str) -> dict[str, str]:
    version, *lines = text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("the header lacks the WARC version or the Content-Length")
    return headers


def _extract_verified_payload(headers: dict[str, str], block: bytes) -> bytes:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers.get("warc-block-digest"), block, "block")
    # The payload digest of a revisit or segmented record covers bytes stored in other records.
    if headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers:
        _verify_digest(headers.get("warc-payload-digest"), payload, "payload")
    return payload


def _verify_digest(expected: str | None, data: bytes, part_name: str) -> None:
    if expected is None:
        return
    algorithm, _, value = expected.partition(":")
    digest = hashlib.new(algorithm.lower().replace("sha-", "sha"), data).digest()
    encoded_digests = digest.hex().upper(), base64.b32encode(digest).decode().rstrip(
        "="
    )
    if value.upper().rstrip("=") not in encoded_digests:
        raise ValueError(f"the {part_name} does not have its stated digest")
