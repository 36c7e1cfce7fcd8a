"""Binary format of token record files.

A `.records` file uses TFRecord framing. All integers are little-endian:

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload

    payload:  int64 doc_id | uint8 1 if doc_id is set | uint8 bytes per id | token ids

The matching `.index` file stores an int64 pair (byte offset, token offset) for each record, plus
a final pair for the end of the file.
"""

import struct
from collections.abc import Sequence

import numpy as np

from flowlens.llm.crc32c import Crc32c

INDEX_ENTRY = np.dtype([("bytes", "<i8"), ("tokens", "<i8")])

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<q?B"
# TFRecord adds this to the rotated CRC so that it stays reliable on data with embedded CRCs.
_MASK_DELTA = np.uint32(0xA282EAD8)

TokenSequence = tuple[int | None, np.ndarray]


class CorruptRecordError(ValueError):
    """Raised when a frame has an invalid length or checksum."""


class RecordCodec:
    """Encodes (doc_id, token ids) pairs as frames and decodes them."""

    def __init__(self):
        self._crc32c = Crc32c()

    def encode(self, sequences: Sequence[TokenSequence]) -> list[bytes]:
        payloads = [
            struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize)
            + ids.tobytes()
            for doc_id, ids in sequences
        ]
        return self._framed(payloads)

    def decode(self, frames: Sequence[bytes], source: str) -> list[TokenSequence]:
        payloads = [
            frame[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
            for frame in frames
        ]
        if self._framed(payloads) != list(frames):
            raise CorruptRecordError(
                f"{source} has a record with a wrong length or checksum"
            )
        sequences = []
        for payload in payloads:
            doc_id, has_id, bytes_per_id = struct.unpack_from(_HEADER_FORMAT, payload)
            ids = np.frombuffer(
                payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEADER_FORMAT)
            )
            sequences.append((doc_id if has_id else None, ids))
        return sequences

    def _framed(self, payloads: list[bytes]) -> list[bytes]:
        lengths = [
            len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads
        ]
        parts = lengths, self._checksums(lengths), payloads, self._checksums(payloads)
        return [b"".join(frame) for frame in zip(*parts, strict=True)]

    def _checksums(self, messages: list[bytes]) -> list[bytes]:
        checksums = self._crc32c(messages)
        masked = ((checksums >> 15) | (checksums << 17)) + _MASK_DELTA
        return [value.to_bytes(_CHECKSUM_BYTES, "little") for value in masked.tolist()]
