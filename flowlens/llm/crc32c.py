"""Vectorized CRC-32C for batches of messages. The standard library only provides IEEE CRC-32.

The checksum is linear, so messages are split into fixed-size blocks. The block checksums are
computed together, shifted to the end of their message and combined with XOR.
"""

from collections.abc import Sequence

import numpy as np

from flowlens.llm.words import bounds_of

# The Castagnoli polynomial in bit-reversed form.
_POLYNOMIAL = np.uint32(0x82F63B78)
_ALL_ONES = np.uint32(0xFFFFFFFF)
_BLOCK_BYTES = 128


class Crc32c:
    """CRC-32C calculator with lookup tables that advance a register by 2**k zero bytes."""

    def __init__(self):
        table = np.arange(256, dtype=np.uint32) << np.array(
            [[0], [8], [16], [24]], np.uint32
        )
        for _ in range(8):
            table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
        self._tables = [table]
        for power in range(40):
            self._tables.append(
                self._moved(self._tables[power].ravel(), power).reshape(4, 256)
            )

    def __call__(self, messages: Sequence[bytes]) -> np.ndarray:
        sizes = np.fromiter(map(len, messages), np.int64, len(messages))
        n_blocks = sizes // _BLOCK_BYTES + 1
        # Left-padding is safe because leading zeros do not change a zero-initialized register.
        widths = (n_blocks * _BLOCK_BYTES).tolist()
        padded = b"".join(
            m.rjust(width, b"\0") for m, width in zip(messages, widths, strict=True)
        )
        registers = np.zeros(n_blocks.sum(), np.uint32)
        for column in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
            registers = self._moved(registers ^ column, 2)
        bounds = bounds_of(n_blocks)
        blocks_after = np.repeat(bounds[1:], n_blocks) - 1 - np.arange(len(registers))
        shifted = self._moved_by(registers, blocks_after * _BLOCK_BYTES)
        initial = self._moved_by(np.full(len(sizes), _ALL_ONES), sizes)
        return np.bitwise_xor.reduceat(shifted, bounds[:-1]) ^ initial ^ _ALL_ONES

    def _moved(self, registers: np.ndarray, power: int) -> np.ndarray:
        byte_planes = (
            registers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
        )
        first, second, third, fourth = map(np.take, self._tables[power], byte_planes)
        return first ^ second ^ third ^ fourth

    def _moved_by(self, registers: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        for power in range(int(n_bytes.max(initial=0)).bit_length()):
            shift_indices = np.flatnonzero((n_bytes >> power) & 1)
            registers[shift_indices] = self._moved(registers[shift_indices], power)
        return registers
