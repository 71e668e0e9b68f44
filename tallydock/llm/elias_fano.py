"""Elias-Fano encoding of a non-decreasing integer sequence, with random access.

The low bits of each value are stored verbatim. The high bits are stored in unary: the i-th value sets bit
``high + i`` of a bit vector. So n values up to u take at most 2 + log2(u / n) bits each, and value i is decoded
by selecting the i-th set bit. To support select, a directory stores the cumulative popcount every 256 bits.
"""

import struct

import numpy as np

# Header fields: value count, low bits per value, and number of blocks in the bit vector.
_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BYTES = 32

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_ONES_IN_BYTE = _BITS_OF_BYTE.sum(axis=1, dtype=np.int16)
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode one or more unsigned values as a header, directory, bit vector and low bits."""
    values, count = values.astype(np.uint64), len(values)
    if not count or (values[1:] < values[:-1]).any():
        raise ValueError("there must be a value, and values must not decrease")
    width = max(0, (int(values[-1]) // count).bit_length() - 1)
    set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    n_blocks = int(set_bits[-1]) // (8 * _BLOCK_BYTES) + 1
    bit_vector = np.zeros(n_blocks * 8 * _BLOCK_BYTES, bool)
    bit_vector[set_bits] = True
    directory = np.searchsorted(
        set_bits, np.arange(n_blocks) * 8 * _BLOCK_BYTES
    ).astype("<u4")
    low_bits = np.unpackbits(
        values.astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little"
    )[:, :width]
    packed = (
        np.packbits(bits, bitorder="little").tobytes()
        for bits in (bit_vector, low_bits.ravel())
    )
    return b"".join(
        [struct.pack(_HEADER, count, width, n_blocks), directory.tobytes(), *packed]
    )


class EliasFano:
    """Zero-copy reader for the sequence at the start of ``buffer``; ``size`` is its encoded size in bytes."""

    def __init__(self, buffer: bytes | memoryview):
        self._count, self._width, n_blocks = struct.unpack_from(_HEADER, buffer)
        vector_offset = _HEADER_BYTES + 4 * n_blocks
        low_offset = vector_offset + n_blocks * _BLOCK_BYTES
        self.size = low_offset + -(-self._count * self._width // 8)
        self._directory = np.frombuffer(buffer, "<u4", n_blocks, _HEADER_BYTES)
        self._vector = np.frombuffer(
            buffer, np.uint8, low_offset - vector_offset, vector_offset
        ).reshape(n_blocks, _BLOCK_BYTES)
        self._low = np.frombuffer(buffer, np.uint8, self.size - low_offset, low_offset)

    def __len__(self) -> int:
        return self._count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions`` without decoding the rest of the sequence."""
        if ((positions < 0) | (positions >= self._count)).any():
            raise IndexError(f"positions run from 0 to {self._count - 1}")
        values = (self._select(positions) - positions).astype(np.uint64) << np.uint64(
            self._width
        )
        for bit in range(self._width):
            bit_offsets = positions * self._width + bit
            values |= ((self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, locating the block, then byte, then bit."""
        rows = np.arange(len(ranks))
        block = np.searchsorted(self._directory, ranks, "right") - 1
        ranks = ranks - self._directory[block]
        popcounts = _ONES_IN_BYTE[self._vector[block]]
        cumulative = popcounts.cumsum(axis=1, dtype=np.int16)
        byte = (cumulative <= ranks[:, None]).sum(axis=1)
        bit = _SELECT_IN_BYTE[
            self._vector[block, byte],
            ranks - cumulative[rows, byte] + popcounts[rows, byte],
        ]
        return 8 * (block * _BLOCK_BYTES + byte) + bit
