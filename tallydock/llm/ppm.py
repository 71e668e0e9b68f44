"""Byte-level prediction by partial matching (PPM), with escape method C and exclusions (Moffat, 1990).

A byte is coded in the longest context in which it has been observed. Each longer known context costs an
escape and excludes the bytes it could have predicted. The model is static: scoring never updates the counts.

An n-gram (a byte and its preceding bytes) is packed into one integer, with the last byte least significant and a
sentinel 1 bit above the first to mark the length. So ``gram >> 8`` is its context, and the empty context is 1.
"""

import numpy as np
import pyarrow as pa

from tallydock.llm.arrays import find_run_offsets, sum_segments
from tallydock.llm.texts import concat_text_bytes

MAX_ORDER = 6

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
START_SYMBOL = 0xFF


def extract_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram with ``order`` bytes of context for every byte, and the offsets of the texts."""
    data, offsets = concat_text_bytes(texts, after=b"")
    grams = np.ones(offsets[-1], np.int64)
    lagged_bytes = [data[: len(grams)]]
    for _ in range(order):
        lagged_bytes.append(np.roll(lagged_bytes[-1], 1))
        lagged_bytes[-1][offsets[offsets < len(grams)]] = START_SYMBOL
    for column in reversed(lagged_bytes):
        grams <<= 8
        grams |= column
    return grams, offsets


class ContextTree:
    """Static PPM statistics for one language, stored as one level of sorted arrays per context length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        """``grams`` must be sorted and include every suffix of each n-gram."""
        self._levels = []
        prev_contexts = None
        prev_totals = None
        for length in range(order + 1):
            start, stop = np.searchsorted(
                grams, [1 << 8 * (length + 1), 2 << 8 * (length + 1)]
            )
            level_grams = grams[start:stop]
            level_counts = counts[start:stop]
            offsets = find_run_offsets(level_grams >> 8)
            contexts = level_grams[offsets[:-1]] >> 8
            n_symbols = np.diff(offsets)
            escape_counts = np.where(n_symbols < 256, n_symbols, 0)
            totals = sum_segments(level_counts, offsets) + escape_counts
            if length:
                # Every byte seen in a context is also seen in its parent, so exclusions can be precomputed.
                parent_totals = prev_totals[
                    np.searchsorted(prev_contexts, _get_suffix(contexts, length - 1))
                ]
                remaining = parent_totals - sum_segments(
                    counts[np.searchsorted(grams, _get_suffix(level_grams, length))],
                    offsets,
                )
            else:
                parent_totals, remaining = 256, 256 - n_symbols
            escape_bits = np.log2(totals / np.maximum(escape_counts, 1)) + np.log2(
                np.maximum(remaining, 1) / parent_totals
            )
            self._levels.append(
                (
                    level_grams,
                    np.log2(np.repeat(totals, n_symbols) / level_counts),
                    contexts,
                    escape_bits,
                )
            )
            prev_contexts, prev_totals = contexts, totals

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. Unseen bytes fall back to a uniform model."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, (level_grams, byte_bits, contexts, escape_bits) in reversed(
            list(enumerate(self._levels))
        ):
            if not len(level_grams):
                continue
            suffixes = _get_suffix(grams[pending], length + 1)
            indices, found = _search_sorted(level_grams, suffixes)
            bits[pending[found]] += byte_bits[indices[found]]
            pending = pending[~found]
            indices, found = _search_sorted(contexts, suffixes[~found] >> 8)
            bits[pending[found]] += escape_bits[indices[found]]
        bits[pending] += 8
        return bits


def _get_suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << 8 * length) - 1) | 1 << 8 * length


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
