"""Represent a batch of texts as one contiguous byte buffer, with words as spans into it."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydock.llm.arrays import HASH_BASE, mix64, sizes_to_offsets, concat_ranges

# Tasks process whole texts in chunks of about this many bytes, so memory use scales with the longest
# text rather than the partition size.
CHUNK_BYTES = 1 << 19

# Padding after the last text, so a multi-byte load starting at any text byte stays in bounds.
_SPACE_PADDING = np.full(16, ord(" "), np.uint8)

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concat_text_bytes(
    texts: pa.Array, after: bytes = b"\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by ``after``, and return the bytes and offsets. Nulls count as empty."""
    empty, after = (pa.scalar(value, pa.large_binary()) for value in (b"", after))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, after
    )
    offsets = sizes_to_offsets(byte_sizes(terminated))
    return (
        np.concatenate(
            [
                np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
                _SPACE_PADDING,
            ]
        ),
        offsets,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Copy possibly overlapping spans of a padded byte buffer into an Arrow binary array."""
    # An Arrow binary view holds a length, then either up to 12 inline bytes or a 4-byte prefix and a buffer location.
    views = np.zeros((len(starts), 4), "<u4")
    views[:, 0] = sizes
    views[:, 1] = sliding_uint64_view(data)[starts]
    views[:, 3] = starts
    inline_idx = np.flatnonzero(sizes <= 12)
    positions = np.arange(12)
    views.view(np.uint8)[inline_idx, 4:] = data[
        starts[inline_idx, None] + positions
    ] * (positions < sizes[inline_idx, None])
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.large_binary()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: 0x20 and 0x09 to 0x0D."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """Word spans for a batch of texts.

    Attributes:
        data: the concatenated, padded text bytes.
        text_offsets: the byte offset of each text in ``data``.
        starts, ends: the byte range of each word in ``data``.
        offsets: the index of each text's first word.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        data, text_offsets = concat_text_bytes(texts)
        return cls.marked(data, text_offsets, ~is_space(data))

    @classmethod
    def marked(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Build words from the runs of bytes where ``word_mask`` is true."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        sizes = self.ends - self.starts
        uint64_view = sliding_uint64_view(self.data)
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_idx = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_idx] - 1) // 8
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        remaining = np.repeat(sizes[long_idx], n_extra_blocks) - block_offsets
        blocks = (
            uint64_view[
                np.repeat(self.starts[long_idx], n_extra_blocks) + block_offsets
            ]
            & _PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(blocks + block_offsets.view(np.uint64) * HASH_BASE),
            sizes_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes)

    def single_spaced(self) -> Words:
        """Return a copy with whitespace normalized to exactly one space after each word."""
        keep_mask = ~is_space(self.data)
        keep_mask[self.ends] = True
        boundaries = sizes_to_offsets(self.ends - self.starts + 1)
        data = np.concatenate([self.data[keep_mask], _SPACE_PADDING])
        data[boundaries[1:] - 1] = ord(" ")
        return self._replace(
            data=data,
            text_offsets=boundaries[self.offsets],
            starts=boundaries[:-1],
            ends=boundaries[1:] - 1,
        )

    def passages(self, word_idx: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        """Return the bytes of ``counts`` words starting at each ``word_idx``, including the separators between them."""
        starts = self.starts[word_idx]
        return substrings(self.data, starts, self.ends[word_idx + counts - 1] - starts)
