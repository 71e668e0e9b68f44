"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Base for polynomial hashing modulo 2**64: an odd number with well-distributed bits.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive tables until they reach ``target_bytes``, clearing the buffer on each yield."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= target_bytes:
            yield _flush_tables(buffer)
            buffered_bytes = 0
    if buffer:
        yield _flush_tables(buffer)


def _flush_tables(tables: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(tables)
    tables.clear()
    return combined


def merge_spans(
    group_ids: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each group's spans and merge overlapping or adjacent ones. Positions must be below 2**32."""
    if not len(group_ids):
        return group_ids, span_starts, span_ends
    unique_ids, group_indices = np.unique(group_ids, return_inverse=True)
    starts = np.sort((group_indices << 32) + span_starts)
    ends = np.sort((group_indices << 32) + span_ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    return unique_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def mask_outside_spans(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of positions outside all spans. Spans must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_windows(hashes: np.ndarray, window_size: int, step: int = 1) -> np.ndarray:
    """Hash the window of ``window_size`` hashes, ``step`` apart, starting at each position. The end is zero-padded."""
    combined = hashes.copy()
    for shift in range(step, window_size * step, step):
        combined *= HASH_BASE
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        shift = min(covered, window_size - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and sizes of a numeric Arrow list array. Null lists are treated as empty."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        list_array.flatten().to_numpy(),
        list_array.value_lengths().fill_null(0).to_numpy(),
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
