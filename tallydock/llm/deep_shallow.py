"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all suffix groups.

Suffixes are bucketed by their first two bytes. Multikey quicksort sorts each bucket to a shallow depth, which
resolves everything except long repeats. Groups that are still tied at that depth are sorted with blind tries.

The order is stored as ranks. A suffix's rank is the suffix array index at which its group of currently tied
suffixes starts, so splitting a group never affects suffixes outside it.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallydock.llm.arrays import find_run_offsets
from tallydock.llm.texts import sliding_uint64_view

SHALLOW_BYTES = 16


def rank_suffixes(
    data: np.ndarray, positions: np.ndarray, classes: np.ndarray, depth: int
) -> np.ndarray:
    """Rank each suffix by the number of suffixes that sort before it by class and first ``depth`` bytes.

    Sorting the positions by rank gives the suffix array; equal ranks mean equal classes and bytes. Every
    position must be followed by ``depth`` bytes, and ``data`` needs eight more bytes of padding.
    """
    buckets = classes.astype(np.int64)
    for offset in range(min(depth, 2)):
        buckets = (buckets << 8) | data[positions + offset]
    order = np.argsort(buckets)
    ranks = np.empty(len(positions), np.int64)
    ranks[order] = _find_run_starts(buckets[order])

    shallow_depth = min(SHALLOW_BYTES, depth // 8 * 8)
    if shallow_depth:
        _multikey_quicksort(data, positions, ranks, shallow_depth)
    if depth > shallow_depth:
        _blind_sort(
            sliding_window_view(data[shallow_depth:], depth - shallow_depth),
            positions,
            ranks,
        )
    return ranks


def find_tied_indices(ranks: np.ndarray) -> np.ndarray:
    """Return the indices of the suffixes whose rank is not unique."""
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1)


def _multikey_quicksort(
    data: np.ndarray, positions: np.ndarray, ranks: np.ndarray, max_depth: int
) -> None:
    """Three-way partition each group on a pivot's next eight bytes; only the equal partition advances in depth."""
    active = np.random.default_rng(0).permutation(find_tied_indices(ranks))
    group_ids = ranks[active]
    starts = np.arange(len(ranks))
    depths = np.zeros(len(ranks), np.int64)
    while len(active):
        keys = sliding_uint64_view(data)[
            positions[active] + depths[group_ids]
        ].byteswap()
        pivots = np.empty(len(starts), np.uint64)
        pivots[group_ids] = keys
        pivots = pivots[group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)

        sizes = np.bincount(partition_ids, minlength=3 * len(starts))
        starts = np.repeat(starts, 3)
        depths = np.repeat(depths, 3)
        starts[1::3] += sizes[::3]
        starts[2::3] += sizes[::3] + sizes[1::3]
        depths[1::3] += 8
        ranks[active] = starts[partition_ids]

        unresolved = (sizes > 1) & (depths < max_depth)
        remaining = np.flatnonzero(unresolved[partition_ids])
        active = active[remaining]
        group_ids = np.cumsum(unresolved)[partition_ids[remaining]] - 1
        starts = starts[unresolved]
        depths = depths[unresolved]


def _blind_sort(tails: np.ndarray, positions: np.ndarray, ranks: np.ndarray) -> None:
    """Sort each group in the left-to-right leaf order of its blind trie.

    A blind trie stores only the depth of each branching node and the first byte of each edge. Each pass builds
    the path to one leaf in every unfinished subtrie: each suffix is compared with that leaf only, which gives
    the node where it diverges from the path and the byte of its edge. Suffixes that diverge on the same edge
    form a subtrie for the next pass. A long common prefix thus costs one comparison, not one pass per byte.
    """
    active = find_tied_indices(ranks)
    length = tails.shape[1]
    leaf_by_rank = np.empty(len(ranks), np.int64)
    while len(active):
        leaf_by_rank[ranks[active]] = active
        suffix_pos = positions[active]
        leaf_pos = positions[leaf_by_rank[ranks[active]]]
        node_depth = np.zeros(len(active), np.int64)
        to_compare = np.flatnonzero(suffix_pos != leaf_pos)
        for chunk in np.array_split(to_compare, 1 + (len(to_compare) * length >> 19)):
            node_depth[chunk] = (
                tails[suffix_pos[chunk]] != tails[leaf_pos[chunk]]
            ).argmax(axis=1)
        edge_byte = tails[suffix_pos, node_depth]
        path_byte = tails[leaf_pos, node_depth]

        # Order edges left of the path top-down, then the leaf itself, then edges right of the path bottom-up.
        level = np.where(edge_byte < path_byte, node_depth, 2 * length - node_depth)
        branch_key = np.where(
            edge_byte == path_byte, length << 8, (level << 8) | edge_byte
        )
        keys = ranks[active] * ((2 * length + 1) << 8) + branch_key
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        ranks[active] += _find_run_starts(keys) - _find_run_starts(ranks[active])

        sizes = np.diff(find_run_offsets(keys))
        active = active[np.repeat(sizes > 1, sizes) & (edge_byte != path_byte)[order]]


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    offsets = find_run_offsets(keys)
    return np.repeat(offsets[:-1], np.diff(offsets))
